"""Cleaning of raw landed lines into typed inspection lines.

Every operator works per batch: ``batch_cols`` (by default ``landing_key``) name the batch and
``order_col`` (``line_no``) orders its lines. Lines of different batches never merge.

The order of the steps matters and follows the cleaning contract of the star load: NA tokens
become null, identical lines collapse (keeping the smallest line number), and only then are
the values rewritten, so lines differing only in case or date format both survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthstar.functions import (
    MONTH_FIRST_FORMATS,
    clamp_min,
    coerce_int,
    is_ambiguous_slash_date,
    is_slash_date,
    normalize_zipcode,
    null_na_tokens,
    parse_mixed_dates,
    replace_sentinels,
    rtrim_length,
    title_case,
)
from healthstar.schema import (
    CLEAN_LINE_LIMITS,
    MISSING_GRADE,
    MISSING_TEXT,
    MISSING_VIOLATION,
    NA_TOKENS,
    RAW_COLUMNS,
)

BATCH = ["landing_key"]
ORDER = "line_no"

# How many lines a task groups, about, where that takes no more tasks than a shuffle can stream to; they take some 250 MB.
LINES_PER_TASK = 250_000
# How many lines a task groups at most, about.
MOST_LINES_PER_TASK = 1_000_000


def null_tokens(df: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Replace NA tokens by null in ``columns``; other columns pass through."""
    return df.withColumns({c: null_na_tokens(c) for c in columns})


def dealt_out(df: DataFrame, lines: int, columns: list[str]) -> DataFrame:
    """``df`` shuffled by ``columns``, where ``lines`` tells about how many rows it has: more of them make more tasks.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, rows stream to one file for each. For more, Spark gathers all
    rows of a scan in memory to sort them, so larger tasks come before more than that.
    """
    conf = df.sparkSession.conf
    usual = int(conf.get("spark.sql.shuffle.partitions"))
    streamed = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(min(max(usual, -(-lines // LINES_PER_TASK)), streamed), -(-lines // MOST_LINES_PER_TASK))
    # With a number of its own a shuffle isn't adapted to small tables, so it is only given where needed.
    return df.repartition(*columns) if tasks == usual or lines <= LINES_PER_TASK else df.repartition(tasks, *columns)


def line_groups(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER) -> DataFrame:
    """One row per group of lines equal in all ten data columns within a batch.

    Columns: the batch columns, ``first_line`` (smallest line number), ``copies`` and the
    ten columns after NA-token nulling. Nulls compare equal. Lines are dealt out by their
    content before they are grouped: most differ, so a task that grouped all it scans would hold
    nearly all of it in memory and shuffle as many lines. Copies of a line only add to its count.
    Lines are counted first, so that many of them make more tasks and not larger ones.
    """
    content = [*batch_cols, *RAW_COLUMNS]
    t = null_tokens(df.select(*batch_cols, order_col, *RAW_COLUMNS))
    return dealt_out(t, df.count(), content).groupBy(*content).agg(
        F.min(order_col).alias("first_line"),
        F.count(F.lit(1)).alias("copies"),
    )


def dedup_rows(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER) -> DataFrame:
    """Keep one line per group of identical lines in a batch: the one with the smallest number."""
    g = line_groups(df, batch_cols, order_col)
    return g.select(*batch_cols, F.col("first_line").alias(order_col), *RAW_COLUMNS)


def duplicate_rows_report(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER) -> DataFrame:
    """Groups of two or more identical lines: batch, first_line, copies, restaurant_id."""
    g = line_groups(df, batch_cols, order_col)
    return g.where(F.col("copies") > 1).select(*batch_cols, "first_line", "copies", "restaurant_id")


def clean_values(
    df: DataFrame,
    keep_cols: list[str],
    date_formats: list[str] = MONTH_FIRST_FORMATS,
    missing_text: str | None = MISSING_TEXT,
    clamp_scores: bool = True,
    missing_score: int | None = 0,
) -> DataFrame:
    """Rewrite the ten columns of NA-nulled lines into their clean, typed values.

    ``missing_text`` is written for a null name or borough (``None`` keeps the null);
    ``missing_score`` replaces scores that are missing or not numbers (``None`` keeps null).
    Lines whose date does not parse keep a null ``inspection_date``; ``clean_lines`` drops
    them.
    """

    def text_or_missing(c: str):
        tc = title_case(c)
        return tc if missing_text is None else F.coalesce(tc, F.lit(missing_text))

    score = coerce_int("score", default=missing_score)
    if clamp_scores:
        score = clamp_min(score, 0)
    return df.select(
        *keep_cols,
        F.col("restaurant_id"),
        text_or_missing("name").alias("name"),
        text_or_missing("borough").alias("borough"),
        normalize_zipcode("zipcode").alias("zipcode"),
        replace_sentinels(title_case("category")).alias("category"),
        parse_mixed_dates("inspection_date", date_formats).alias("inspection_date"),
        score.alias("score"),
        F.coalesce(F.col("grade"), F.lit(MISSING_GRADE)).alias("grade"),
        F.coalesce(F.col("violation_description"), F.lit(MISSING_VIOLATION)).alias("violation_description"),
        F.col("critical_flag"),
    )


def cleaned_line_groups(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER, **options) -> DataFrame:
    """Each group of identical lines, cleaned: batch columns, line number, ``copies``, ten clean columns.

    The line number is the group's smallest; ``inspection_date`` is null where no format
    fits. Both ``clean_lines`` and ``batch_metrics`` derive from this one aggregate.
    """
    g = line_groups(df, batch_cols, order_col).withColumnRenamed("first_line", order_col)
    return clean_values(g, [*batch_cols, order_col, "copies"], **options)


def kept_lines(groups: DataFrame) -> DataFrame:
    """The lines of ``cleaned_line_groups`` that cleaning keeps (a parsed date), without ``copies``.

    The condition also reads the aggregate's ``copies``, so the optimizer keeps it after the
    de-duplicating aggregate instead of copying it in front of the shuffle: each distinct
    line's date is then parsed once, in the stage that cleans it, rather than once before the
    shuffle and again after it.
    """
    parsed_after_dedup = F.when(F.col("copies") > 0, F.col("inspection_date"))
    return groups.where(parsed_after_dedup.isNotNull()).drop("copies")


def clean_lines(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER, **options) -> DataFrame:
    """The full cleaning of landed lines, one output row per kept line.

    Columns: batch columns, line number and the ten clean columns (``inspection_date`` a
    date, ``score`` an int). Lines whose date cannot be parsed are dropped.
    """
    return kept_lines(cleaned_line_groups(df, batch_cols, order_col, **options))


def dropped_bad_dates(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER, date_formats: list[str] = MONTH_FIRST_FORMATS) -> DataFrame:
    """The de-duplicated lines that cleaning drops because their date cannot be parsed."""
    d = dedup_rows(df, batch_cols, order_col)
    return d.where(parse_mixed_dates("inspection_date", date_formats).isNull()).select(
        *batch_cols, order_col, "restaurant_id", "inspection_date"
    )


def over_limit(limits: dict[str, int] = CLEAN_LINE_LIMITS):
    """True when any limited text column is longer than its limit (trailing spaces ignored)."""
    checks = [F.coalesce(rtrim_length(c) > F.lit(n), F.lit(False)) for c, n in limits.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def faulty() -> Column:
    """True for clean lines that the star cannot hold."""
    return F.col("restaurant_id").isNull() | over_limit()


def line_faults(clean: DataFrame, limits: dict[str, int] = CLEAN_LINE_LIMITS) -> DataFrame:
    """One row per fault of a clean line: landing_key, line_no, column_name, fault (missing or too long), value."""

    def fault(column: str, kind: str) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("fault"), F.col(column).alias("value"))

    missing = F.when(F.col("restaurant_id").isNull(), fault("restaurant_id", "missing"))
    too_long = [F.when(rtrim_length(c) > n, fault(c, "too long")) for c, n in limits.items()]
    found = F.array_compact(F.array(missing, *too_long))
    return clean.where(faulty()).select("landing_key", "line_no", F.inline(found))


def metrics_of_groups(groups: DataFrame, batch_cols: list[str] = BATCH) -> DataFrame:
    """Per batch metrics from ``cleaned_line_groups``: one aggregate per batch.

    Columns: batch columns, rows_read, duplicates_removed, bad_dates_dropped, rows_kept,
    restaurants (distinct ids among kept lines, null counting as one value), null_ids and
    too_long (kept lines the load rejects), ready.
    """
    kept = F.col("inspection_date").isNotNull()
    rid = F.col("restaurant_id")
    m = groups.groupBy(*batch_cols).agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("duplicates_removed"),
        F.count_if(~kept).alias("bad_dates_dropped"),
        F.count_if(kept).alias("rows_kept"),
        F.count_distinct(F.when(kept, rid)).alias("_ids"),
        F.max(F.when(kept & rid.isNull(), 1).otherwise(0)).alias("_null_id"),
        F.count_if(kept & rid.isNull()).alias("null_ids"),
        F.count_if(kept & over_limit()).alias("too_long"),
    )
    return m.select(
        *batch_cols,
        F.col("rows_read").cast("long").alias("rows_read"),
        F.col("duplicates_removed").cast("long").alias("duplicates_removed"),
        "bad_dates_dropped",
        "rows_kept",
        (F.col("_ids") + F.col("_null_id")).cast("long").alias("restaurants"),
        "null_ids",
        "too_long",
        ((F.col("null_ids") == 0) & (F.col("too_long") == 0) & (F.col("rows_kept") > 0)).alias("ready"),
    )


def batch_metrics(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER, **options) -> DataFrame:
    """Per batch: what cleaning does to it and whether the star load would accept it."""
    return metrics_of_groups(cleaned_line_groups(df, batch_cols, order_col, **options), batch_cols)


def run_metrics(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER) -> DataFrame:
    """Per batch: rows_read, duplicates_removed, bad_dates_dropped, rows_kept, restaurants, facts."""
    m = batch_metrics(df, batch_cols, order_col)
    return m.select(
        *batch_cols, "rows_read", "duplicates_removed", "bad_dates_dropped", "rows_kept", "restaurants",
        F.col("rows_kept").alias("facts"),
    )


def batch_load_readiness(df: DataFrame, batch_cols: list[str] = BATCH, order_col: str = ORDER) -> DataFrame:
    """Per batch: null_ids, too_long, rows_kept and whether the star load would accept it."""
    m = batch_metrics(df, batch_cols, order_col)
    return m.select(*batch_cols, "null_ids", "too_long", "rows_kept", "ready")


def raw_batch_profile(df: DataFrame, batch_cols: list[str] = BATCH) -> DataFrame:
    """Per batch and data column: lines where the value is missing (null or NA token), and lines."""
    t = null_tokens(df.select(*batch_cols, *RAW_COLUMNS))
    agg = t.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS],
    )
    return agg.unpivot([*batch_cols, "lines"], RAW_COLUMNS, "column_name", "missing").select(
        *batch_cols, "column_name", "missing", "lines"
    )


def ambiguous_slash_dates(df: DataFrame, batch_cols: list[str] = BATCH) -> DataFrame:
    """Per batch: slash dates, those reading differently month- and day-first, and all lines."""
    d = null_na_tokens("inspection_date")
    return df.groupBy(*batch_cols).agg(
        F.count_if(is_slash_date(d)).alias("slash_dates"),
        F.count_if(is_ambiguous_slash_date(d)).alias("ambiguous"),
        F.count(F.lit(1)).alias("lines"),
    )


# ---------------------------------------------------------------------------------------------
# The same results stated in SQL over the tables registered under their own names (DuckDB
# dialect). Tests run them as an independent check of the DataFrame code above.

_NA_LIST_SQL = ", ".join("'" + t + "'" for t in NA_TOKENS)
_CASED_SQL = r"\p{Lu}\p{Ll}\p{Lt}"


def _nulled_sql(c: str) -> str:
    return f"case when {c} in ({_NA_LIST_SQL}) then null else {c} end"


def _title_case_sql(c: str) -> str:
    runs = f"regexp_extract_all({c}, '[{_CASED_SQL}]+|[^{_CASED_SQL}]+')"
    word = f"case when regexp_matches(r, '^[{_CASED_SQL}]') then upper(r[1]) || lower(r[2:]) else r end"
    return f"array_to_string(list_transform({runs}, lambda r: {word}), '')"


def _valid_date_sql(y: str, m: str, d: str) -> str:
    return f"case when cast({y} as int) >= 1 then try(make_date(cast({y} as int), cast({m} as int), cast({d} as int))) end"


def _parse_date_sql(c: str) -> str:
    iso = r"^\d{4}-\d{1,2}-\d{1,2}\z"
    slash = r"^\d{1,2}/\d{1,2}/\d{4}\z"
    dash = r"^\d{1,2}-\d{1,2}-\d{4}\z"
    ts = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"

    def part(sep: str, i: int) -> str:
        return f"split_part({c}, '{sep}', {i})"

    time_ok = f"cast(substr({c}, 12, 2) as int) <= 23 and cast(substr({c}, 15, 2) as int) <= 59 and cast(substr({c}, 18, 2) as int) <= 59"
    return f"""coalesce(
      case when regexp_matches({c}, '{iso}') then {_valid_date_sql(part('-', 1), part('-', 2), part('-', 3))} end,
      case when regexp_matches({c}, '{slash}') then {_valid_date_sql(part('/', 3), part('/', 1), part('/', 2))} end,
      case when regexp_matches({c}, '{slash}') then {_valid_date_sql(part('/', 3), part('/', 2), part('/', 1))} end,
      case when regexp_matches({c}, '{dash}') then {_valid_date_sql(part('-', 3), part('-', 1), part('-', 2))} end,
      case when regexp_matches({c}, '{dash}') then {_valid_date_sql(part('-', 3), part('-', 2), part('-', 1))} end,
      case when regexp_matches({c}, '{ts}') and {time_ok}
           then {_valid_date_sql(f'substr({c}, 1, 4)', f'substr({c}, 6, 2)', f'substr({c}, 9, 2)')} end)"""


def _coerce_score_sql(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    number = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
    return f"coalesce(case when regexp_matches({t}, '{number}') then try_cast(trunc(try_cast({t} as double)) as int) end, 0)"


_RAW_LIST_SQL = ", ".join(RAW_COLUMNS)

# Landed lines with NA tokens as null.
NULLED_LINES_SQL = f"""
select landing_key, line_no, landed_at, {", ".join(f"{_nulled_sql(c)} as {c}" for c in RAW_COLUMNS)}
from landed_rows
"""

# Groups of identical lines per batch: first line number and copies.
LINE_GROUPS_SQL = f"""
select landing_key, min(line_no) as first_line, count(*) as copies, {_RAW_LIST_SQL}
from ({NULLED_LINES_SQL}) group by landing_key, {_RAW_LIST_SQL}
"""

# Every de-duplicated line, cleaned, with a null date where no format fits.
CLEANED_GROUPS_SQL = f"""
select landing_key, first_line as line_no, copies, restaurant_id,
       coalesce({_title_case_sql("name")}, 'Nan') as name,
       coalesce({_title_case_sql("borough")}, 'Nan') as borough,
       coalesce(replace(zipcode, '.0', ''), '00000') as zipcode,
       case when coalesce({_title_case_sql("category")}, '') in ('', 'Nan', 'None') then 'Unknown'
            else {_title_case_sql("category")} end as category,
       {_parse_date_sql("inspection_date")} as inspection_date,
       greatest({_coerce_score_sql("score")}, 0) as score,
       coalesce(grade, 'N/A') as grade,
       coalesce(violation_description, 'No violation recorded') as violation_description,
       critical_flag
from ({LINE_GROUPS_SQL})
"""

CLEAN_DATASET_SQL = f"""
select * exclude (copies) from ({CLEANED_GROUPS_SQL}) where inspection_date is not null
"""

DEDUP_ROWS_SQL = f"""
select landing_key, first_line as line_no, {_RAW_LIST_SQL} from ({LINE_GROUPS_SQL})
"""

DUPLICATE_ROWS_REPORT_SQL = f"""
select landing_key, first_line, copies, restaurant_id from ({LINE_GROUPS_SQL}) where copies > 1
"""

DROPPED_BAD_DATES_SQL = f"""
select landing_key, first_line as line_no, restaurant_id, inspection_date
from ({LINE_GROUPS_SQL}) where {_parse_date_sql("inspection_date")} is null
"""

TITLE_CASE_SQL = f"""
select landing_key, line_no, {_title_case_sql("name")} as name, {_title_case_sql("category")} as category,
       {_title_case_sql("borough")} as borough
from ({NULLED_LINES_SQL})
"""

REPLACE_SENTINELS_SQL = f"""
select landing_key, line_no,
       case when coalesce({_title_case_sql("category")}, '') in ('', 'Nan', 'None') then 'Unknown'
            else {_title_case_sql("category")} end as category
from ({NULLED_LINES_SQL})
"""

NORMALIZE_ZIPCODE_SQL = f"""
select landing_key, line_no, coalesce(replace(zipcode, '.0', ''), '00000') as zipcode from ({NULLED_LINES_SQL})
"""

FILL_NULLS_SQL = f"""
select landing_key, line_no, coalesce(grade, 'N/A') as grade,
       coalesce(violation_description, 'No violation recorded') as violation_description
from ({NULLED_LINES_SQL})
"""

COERCE_SCORE_SQL = f"""
select landing_key, line_no, {_coerce_score_sql("score")} as score from ({NULLED_LINES_SQL})
"""

CLAMP_NEGATIVE_SCORES_SQL = f"""
select landing_key, line_no, greatest({_coerce_score_sql("score")}, 0) as score from ({NULLED_LINES_SQL})
"""

PARSE_MIXED_DATES_SQL = f"""
select landing_key, line_no, {_parse_date_sql("inspection_date")} as inspection_date from ({NULLED_LINES_SQL})
"""

_SLASH_SQL = r"^\d{1,2}/\d{1,2}/\d{4}\z"
_MONTH_FIRST_SQL = _valid_date_sql("split_part(inspection_date, '/', 3)", "split_part(inspection_date, '/', 1)", "split_part(inspection_date, '/', 2)")
_DAY_FIRST_SQL = _valid_date_sql("split_part(inspection_date, '/', 3)", "split_part(inspection_date, '/', 2)", "split_part(inspection_date, '/', 1)")

AMBIGUOUS_SLASH_DATES_SQL = f"""
with d as (
  select landing_key,
         case when regexp_matches(inspection_date, '{_SLASH_SQL}') then {_MONTH_FIRST_SQL} end as m_first,
         case when regexp_matches(inspection_date, '{_SLASH_SQL}') then {_DAY_FIRST_SQL} end as d_first
  from ({NULLED_LINES_SQL})
)
select landing_key,
       count(*) filter (where m_first is not null or d_first is not null) as slash_dates,
       count(*) filter (where m_first is not null and d_first is not null and m_first <> d_first) as ambiguous,
       count(*) as lines
from d group by landing_key
"""

RAW_BATCH_PROFILE_SQL = f"""
select landing_key, column_name, count(*) filter (where value is null) as missing, count(*) as lines
from (
  select landing_key, column_name, value from (
    select landing_key, {", ".join(f"struct_pack(v := {c}) as {c}" for c in RAW_COLUMNS)} from ({NULLED_LINES_SQL})
  ) unpivot (s for column_name in ({_RAW_LIST_SQL}))
  cross join lateral (select s.v as value)
)
group by landing_key, column_name
"""

_LIMITS_SQL = " or ".join(f"coalesce(length(rtrim({c})) > {n}, false)" for c, n in CLEAN_LINE_LIMITS.items())

# Per batch counts of what cleaning does and whether the load accepts the batch.
BATCH_METRICS_SQL = f"""
select landing_key,
       sum(copies) as rows_read,
       sum(copies - 1) as duplicates_removed,
       count(*) filter (where inspection_date is null) as bad_dates_dropped,
       count(*) filter (where inspection_date is not null) as rows_kept,
       count(distinct restaurant_id) filter (where inspection_date is not null)
         + max(case when inspection_date is not null and restaurant_id is null then 1 else 0 end) as restaurants,
       count(*) filter (where inspection_date is not null and restaurant_id is null) as null_ids,
       count(*) filter (where inspection_date is not null and ({_LIMITS_SQL})) as too_long
from ({CLEANED_GROUPS_SQL}) group by landing_key
"""

RUN_METRICS_SQL = f"""
select landing_key, cast(rows_read as bigint) as rows_read, cast(duplicates_removed as bigint) as duplicates_removed,
       bad_dates_dropped, rows_kept, restaurants, rows_kept as facts
from ({BATCH_METRICS_SQL})
"""

BATCH_LOAD_READINESS_SQL = f"""
select landing_key, null_ids, too_long, rows_kept, (null_ids = 0 and too_long = 0 and rows_kept > 0) as ready
from ({BATCH_METRICS_SQL})
"""
