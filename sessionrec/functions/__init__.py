"""Column-level helpers: codes, orders, hashes, recency weights, calendar fields."""

from sessionrec.functions.columns import (
    EVENT_COLUMNS,
    RECALL_WEIGHTS,
    TYPE_CODES,
    TYPE_NAMES,
    calendar_parts,
    count_if,
    event_order,
    event_order_desc,
    int_tokens,
    recency,
    round9,
    safe_ratio,
    seeded_hash,
    session_window,
    top_k_per_group,
    type_code,
    type_name,
)
