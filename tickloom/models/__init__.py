"""Training, scoring, validation and storage of per-symbol models, plus a news sentiment model."""
