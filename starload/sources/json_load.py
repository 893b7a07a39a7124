"""Schema-driven JSON loading: mapping, type coercion, truncation and an error budget.

* ``parse_records`` turns raw JSON lines into typed columns.  Every
  value is first taken out as text (through a VARIANT, so integer JSON numbers
  in text columns keep their digits) and then converted with ``try_cast``:
  quoted numbers convert, ``""``, ``null`` or a missing key give NULL, and a
  non-empty value that does not convert marks the record bad.  Key lookup is
  case-sensitive; keys that are not mapped are ignored.
* ``json_paths`` / ``column_paths`` give the two mappings: an explicit list
  of JSON paths (the n-th path fills the n-th column) or top-level keys equal
  to the column names.
* ``truncate_utf8`` cuts a string to its longest prefix of at most
  ``max_bytes`` UTF-8 bytes that ends on a whole character.
* ``apply_error_budget`` splits good and bad records and fails the load
  when the bad records reach the budget.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.schemas import MAX_STRING_BYTES

ERROR = "_error"
RAW = "_raw"
ROWS_AT_ONCE = 20_000


class LoadError(RuntimeError):
    """A load found more bad records than its budget allows; nothing was written."""


def json_paths(keys: Sequence[str]) -> list[str]:
    """JSON paths naming top-level keys, e.g. ``$['userId']``."""
    return [f"$['{k}']" for k in keys]


def column_paths(schema: T.StructType) -> list[str]:
    """Mapping by name: each column is filled by the top-level key of the same name."""
    return json_paths(schema.fieldNames())


def truncate_utf8(c: Column, max_bytes: int = MAX_STRING_BYTES) -> Column:
    """The longest prefix of ``c`` of at most ``max_bytes`` UTF-8 bytes ending on a whole character."""
    raw = c.cast("binary")
    # A UTF-8 character has at most 4 bytes, so one of the last four cut points is a boundary.
    cuts = [F.substring(raw, 1, max_bytes - back).cast("string") for back in range(4)]
    shortened = F.coalesce(*[F.when(F.is_valid_utf8(cut), cut) for cut in cuts])
    return F.when(F.octet_length(c) > max_bytes, shortened).otherwise(c)


@contextmanager
def _repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Plans made inside accept JSON objects that repeat a key; the last value counts."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def with_object(lines: DataFrame, line_col: str, name: str) -> DataFrame:
    """Add ``name``: a VARIANT list of the line alone if it is exactly one JSON object in valid UTF-8, else NULL."""
    line = F.col(line_col)
    # Spark's parser ignores what follows a value. Inside brackets such text is an error, unless it starts with a comma
    # (a second element) or a bracket of its own (which braces then do not accept).
    listed = F.try_parse_json(F.concat(F.lit("["), F.when(F.is_valid_utf8(line), line), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}")))
    single = F.try_variant_get(F.col(name), "$[1]", "variant").isNull() & (~line.rlike(r"\}\s*\]") | held.isNotNull())
    with _repeated_keys(lines.sparkSession):
        return lines.withColumn(name, listed).withColumn(
            name, F.when(line.rlike(r"^\s*\{") & single, F.col(name))
        )


def parse_records(
    lines: DataFrame,
    schema: T.StructType,
    paths: Sequence[str],
    line_col: str = "line",
    max_bytes: int | None = MAX_STRING_BYTES,
    truncate: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed columns of ``schema`` plus ``_error`` (NULL, or ``struct(reason, column_name)``).

    Reasons, first that applies: ``not_object`` (not a single JSON object),
    ``bad_value`` (a non-empty mapped value does not convert to its column
    type), ``too_long`` (a mapped string is over ``max_bytes`` UTF-8 bytes and
    ``truncate`` is off).  ``column_name`` is the first such column in column
    order.  ``keep`` lists input columns carried through (e.g. file position).
    """
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} JSON paths given for {len(schema.fields)} columns")
    parsed = with_object(lines.select(*keep, F.col(line_col).alias(RAW)), RAW, "_v")
    # Taken out once, in a step of their own: values and checks use each text several times.
    texts = [F.try_variant_get(F.col("_v"), f"$[0]{path[1:]}", "string").alias(f"_t{n}") for n, path in enumerate(paths)]
    parsed = parsed.select(*keep, RAW, F.col("_v").isNull().alias("_bad"), *texts)
    typed, bad_value, too_long = [], [], []
    for n, field in enumerate(schema.fields):
        text = F.col(f"_t{n}")
        if isinstance(field.dataType, T.StringType):
            if max_bytes is not None and truncate:
                value = truncate_utf8(text, max_bytes)
            else:
                value = text
            if max_bytes is not None and not truncate:
                too_long.append((field.name, F.coalesce(F.octet_length(text) > max_bytes, F.lit(False))))
        else:
            value = text.try_cast(field.dataType)
            failed = text.isNotNull() & (text != "") & value.isNull()
            bad_value.append((field.name, failed))
        typed.append(value.alias(field.name))

    def first(flags: list[tuple[str, Column]]) -> tuple[Column, Column]:
        if not flags:
            return F.lit(False), F.lit(None).cast("string")
        anyf = flags[0][1]
        for _, flag in flags[1:]:
            anyf = anyf | flag
        name = F.coalesce(*[F.when(flag, F.lit(n)) for n, flag in flags])
        return anyf, name

    any_bad, bad_name = first(bad_value)
    any_long, long_name = first(too_long)
    error = (
        F.when(F.col("_bad"), F.struct(F.lit("not_object").alias("reason"), F.lit(None).cast("string").alias("column_name")))
        .when(any_bad, F.struct(F.lit("bad_value").alias("reason"), bad_name.alias("column_name")))
        .when(any_long, F.struct(F.lit("too_long").alias("reason"), long_name.alias("column_name")))
    )
    return parsed.select(*keep, RAW, *typed, error.alias(ERROR))


@dataclass
class BudgetResult:
    good: DataFrame
    rejects: DataFrame
    bad_records: int
    failed: bool
    cached: DataFrame

    def release(self) -> None:
        """Free the parsed records; a later read of the same folder would otherwise reuse them."""
        self.cached.unpersist()


def apply_error_budget(parsed: DataFrame, columns: Sequence[str], max_errors: int = 0) -> BudgetResult:
    """Split parsed records into good rows and rejects, counting the rejects once.

    The load fails when ``bad > 0 and bad >= max_errors`` (so a budget of 0
    fails on the first bad record).  The parsed frame is persisted so the
    count and the later write read the input once; call ``release()`` after the write.
    Many small files are read by many tasks; both parts are then held by as few as their rows need.
    """
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad, records = parsed.agg(F.count(ERROR), F.count(F.lit(1))).first()
    except Exception:
        parsed.unpersist()
        raise
    failed = bad > 0 and bad >= max_errors
    rejects = parsed.where(F.col(ERROR).isNotNull()).coalesce(bad // ROWS_AT_ONCE + 1)
    good = parsed.where(F.col(ERROR).isNull()).select(*columns).coalesce((records - bad) // ROWS_AT_ONCE + 1)
    return BudgetResult(good=good, rejects=rejects, bad_records=bad, failed=failed, cached=parsed)


def fail_on_error(parsed: DataFrame, columns: Sequence[str], what: str = "record") -> DataFrame:
    """Good rows of ``parsed``; the job evaluating them fails on the first bad record.

    Used for loads with no error budget: one pass, nothing cached, and a
    failing write leaves its target unchanged.
    """
    message = F.concat(F.lit(f"bad {what}: "), F.col(f"{ERROR}.reason"))
    first, rest = columns[0], columns[1:]
    guarded = F.when(F.col(ERROR).isNotNull(), F.raise_error(message)).otherwise(F.col(first))
    return parsed.select(guarded.alias(first), *rest)
