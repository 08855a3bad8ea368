"""Group the records of each fetch into one nested row, regardless of which archive files contain them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    transform,
    trim,
    when,
)

from ceteris.llm.columns import salted_join
from ceteris.operators.relational import union_by_name
from ceteris.workspace import checkpoint

CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
RELATED_RECORD_TYPES = ("request", "metadata")
MAX_RELATED_RECORDS = 1000


def assemble_captures(
    records: DataFrame, max_companions: int = MAX_RELATED_RECORDS
) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, and arrays of ``requests`` and ``metadata``.

    A capture is a response, revisit or resource record. Request and metadata records are linked to it through
    ``WARC-Concurrent-To``, in either direction, directly or transitively. If several captures are reachable, the
    nearest is used, with ties broken by smallest id. An unmatched record becomes a capture with a null ``response``.
    A capture with more than ``max_companions`` related records is split across rows numbered by ``part``.

    All input columns are nested, so drop unneeded ones first, especially ``payload``. Records are deduplicated
    by id; those with a null id or another type, such as ``warcinfo``, are dropped.
    """
    valid_records = records.filter(
        isnotnull("record_id")
        & col("record_type").isin(*CAPTURE_RECORD_TYPES, *RELATED_RECORD_TYPES)
    )
    nested = checkpoint(
        valid_records.select(col("record_id").alias("id"), struct("*").alias("record"))
    )
    record_type = col("record.record_type")
    responses = nested.filter(record_type.isin(*CAPTURE_RECORD_TYPES)).withColumn(
        "capture_id", col("id")
    )
    related = _assign_capture_ids(
        nested.filter(record_type.isin(*RELATED_RECORD_TYPES)), responses
    )

    part_counts = related.groupBy("capture_id").agg(
        ceil(count("*") / max_companions).alias("n_parts")
    )
    related_with_counts = salted_join(
        related, checkpoint(part_counts.filter("n_parts > 1")), "capture_id", "left"
    )
    all_records = union_by_name([responses, related_with_counts]).withColumn(
        "part", expr("int(ifnull(pmod(xxhash64(id), n_parts), 0))")
    )
    return all_records.groupBy("capture_id", "part").agg(
        F.max(when(record_type.isin(*CAPTURE_RECORD_TYPES), col("record"))).alias(
            "response"
        ),
        sort_array(collect_list(when(record_type == "request", col("record")))).alias(
            "requests"
        ),
        sort_array(collect_list(when(record_type == "metadata", col("record")))).alias(
            "metadata"
        ),
    )


def resolve_revisits(captures: DataFrame, original_expr: Column) -> DataFrame:
    """Add an ``original`` column: ``original_expr`` evaluated on the capture a revisit refers to, or null if none.

    ``captures`` is read several times and should be checkpointed.
    """
    revisits = captures.filter("response.refers_to IS NOT NULL").withColumn(
        "referred", col("response.refers_to")
    )
    candidates = captures.filter("response IS NOT NULL").select(
        col("capture_id").alias("referred"), original_expr.alias("original")
    )
    originals = checkpoint(
        candidates.join(
            revisits.select("referred").distinct().hint("merge"),
            "referred",
            "left_semi",
        )
    )
    resolved = salted_join(revisits, originals, "referred", "left").drop("referred")
    return union_by_name([resolved, captures.filter("response.refers_to IS NULL")])


def metadata_field(name: str) -> Column:
    """Return the first value of the field ``name`` in a capture's metadata records, or null if absent."""
    lines = flatten(
        transform(
            "metadata", lambda record: split(record["payload"].cast("string"), "\r?\n")
        )
    )
    matching_lines = F.filter(
        lines, lambda line: startswith(lower(line), lit(f"{name.lower()}:"))
    )
    return trim(substr(get(matching_lines, 0), lit(len(name) + 2)))


def _assign_capture_ids(unassigned: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign each record a ``capture_id`` by breadth-first search over links. Most archives need one iteration."""
    assigned, frontier = [], responses
    while True:
        # For each id, prefer the capture of the record with that id over records that only reference it.
        candidate = struct(
            (col("link") != col("id")).alias("second_hand"), "capture_id"
        )
        candidates = checkpoint(
            _explode_link_ids(frontier)
            .groupBy("link")
            .agg(F.min(candidate).alias("claim"))
        )
        matches_by_id = salted_join(
            _explode_link_ids(unassigned), candidates, "link", "left"
        ).groupBy("id")
        best_capture_id = F.min("claim")["capture_id"]
        assignments = checkpoint(
            matches_by_id.agg(
                F.max("record").alias("record"), best_capture_id.alias("capture_id")
            )
        )
        frontier = assignments.filter("capture_id IS NOT NULL")
        unassigned = assignments.filter("capture_id IS NULL")
        assigned.append(frontier)
        if not all(
            assignments.selectExpr(
                "count(capture_id)", "count_if(capture_id IS NULL)"
            ).first()
        ):
            return union_by_name(
                [*assigned, unassigned.withColumn("capture_id", col("id"))]
            )


def _explode_link_ids(records: DataFrame) -> DataFrame:
    """Emit one row for each record's own id and one per referenced id. Only the former retains ``record``."""
    links = records.withColumn(
        "link", explode(array_union(array("id"), "record.concurrent_to"))
    )
    return links.withColumn("record", when(col("link") == col("id"), col("record")))
