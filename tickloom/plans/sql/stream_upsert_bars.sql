-- The streamed upserts end where the batch upsert does.
-- uses: upsert_bars
SELECT * FROM upsert_bars
