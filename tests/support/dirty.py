"""Copy the test tables, injecting nulls, duplicates and skew (one key or record accounts for a third of the rows)."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "fundamentals": ["gvkey", "datadate", "indfmt", "consol", "popsrc", "datafmt"],
    "stock_months": ["permno", "ret_date"],
    "security_names": ["permno", "namedt", "nameenddt"],
    "firm_links": ["gvkey", "linkdt", "linkprim", "linktype"],
    "policies": [],
    "household_waves": ["household_id", "wave"],
    "case_counts": ["area_id", "report_date", "received_at"],
    "emissions": ["country", "obs_year"],
    "events": ["event_id"],
    "lineitem": ["l_orderkey"],
    "workers": ["worker_id"],
    "census": ["person_id"],
    "tracts": ["tract_id"],
    "downloads": ["fetch_id", "kind", "url", "fetched_at"],
    "documents": ["doc_id"],
    "pages": ["page_id"],
    "orders": ["o_orderkey"],
    "part": ["p_partkey"],
}
UNIQUE_KEY_TABLES = {
    "workers",
    "census",
    "tracts",
    "downloads",
    "documents",
    "pages",
    "orders",
    "part",
}
# Use a lower null rate here: one null can drop two firm-years from the study, and its yearly fits need 50 firms.
NULL_FRACTIONS = dict.fromkeys(
    ["fundamentals", "stock_months", "security_names"], 0.002
)
SKEWED_COLUMNS = {
    "policies": ["county", "policy_id", "tiv_2012"],
    "case_counts": ["area_id"],
    "events": ["event_type"],
    "lineitem": ["l_partkey"],
    "orders": ["o_custkey"],
    "workers": ["faminc"],
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        # Deduplicate first and add duplicates last, so rows that share a key remain exact copies.
        table = table.filter(
            ~table.to_pandas().duplicated().to_numpy()
        ).combine_chunks()
        n_rows = len(table)
        for i, (column, values) in enumerate(zip(table.column_names, table.columns)):
            if column in SKEWED_COLUMNS.get(name, []):
                values = pc.if_else(
                    rng.random(n_rows) < 1 / 3, values.drop_null()[n_rows // 2], values
                )
            if column not in non_null_columns:
                null_mask = rng.random(n_rows) < NULL_FRACTIONS.get(name, 0.01)
                values = pc.if_else(null_mask, pa.scalar(None, values.type), values)
            table = table.set_column(i, column, values)
        indices = np.arange(n_rows)
        if name not in UNIQUE_KEY_TABLES:
            indices = np.concatenate(
                [
                    indices,
                    rng.integers(n_rows, size=n_rows // 20),
                    np.full(n_rows // 2, n_rows // 3),
                ]
            )
        pq.write_table(
            table.take(rng.permutation(indices)), target_dir / f"{name}.parquet"
        )
