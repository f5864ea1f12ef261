"""Edge-case versions of the sample tables for tests, with many nulls, a skewed customer key and many duplicate rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "subscriber_snapshots": ["snapshot_id"],
    "scoring_requests": ["request_id"],
    "customer_profiles": ["customer_id"],
    "plan_markets": ["plan_code", "market_code"],
    "tariff_history": ["plan_code", "market_code", "valid_from"],
    "billing_features": ["customer_id", "billed_at"],
    "usage_feed": ["usage_id", "loaded_at"],
    "risk_scores": ["case_id", "model_name"],
    "outcome_scores": ["case_id", "model_name"],
    "addon_scores": ["case_id", "model_name"],
    "topic_records": ["topic", "partition_no", "record_offset", "record_ts", "ts_type"],
}
TABLES_ALLOWING_DUPLICATES = (
    "scoring_requests",
    "usage_feed",
    "risk_scores",
    "outcome_scores",
    "addon_scores",
)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = np.random.default_rng(11)
    hot_customer_id = pq.read_table(f"{source_dir}/billing_features.parquet")[
        "customer_id"
    ][0]
    for name, key_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        columns = dict(zip(table.column_names, table.columns))
        for column in (
            column for column in table.column_names if column not in key_columns
        ):
            values = columns[column]
            if column == "customer_id":
                values = pc.if_else(
                    rng.random(len(table)) < 1 / 3, hot_customer_id, values
                )
            columns[column] = values.take(
                pa.array(np.arange(len(table)), mask=rng.random(len(table)) < 0.15)
            )
        # Rows with the same key are exact duplicates in the source and must remain so after injecting nulls and skew.
        first_index_by_key = {}
        keys = zip(*(table[column].to_pylist() for column in key_columns))
        rows = np.array(
            [
                first_index_by_key.setdefault(key, index)
                for index, key in enumerate(keys)
            ]
        )
        if name in TABLES_ALLOWING_DUPLICATES:
            rows = np.concatenate(
                [
                    rows,
                    rng.choice(rows, len(rows) // 10),
                    rng.choice(rows[:4], len(rows) // 2),
                ]
            )
        pq.write_table(
            pa.table(columns).take(rng.permutation(rows)),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
