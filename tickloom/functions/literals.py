"""SQL literals for values that are too large to build element by element."""

import json


def nested_literal_sql(value: object, data_type: str) -> str:
    """Return SQL for a nested literal, serialized as a single JSON string regardless of size."""
    escaped_json = json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{escaped_json}', '{data_type}')"
