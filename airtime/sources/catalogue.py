"""The programme catalogue: a headerless thirty-column text dump, typed once.

Missing values arrive as the text ``NULL``.  Ids and numbers are digit
strings; air times are ``yyyy-MM-dd HH:mm:ss`` with optional milliseconds.
Anything that does not parse becomes a real null, never an error, so one bad
row cannot fail a job over the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the catalogue dump.
CATALOGUE_COLUMNS = [
    "PROGRAM_ID", "SUBCATEGORY_ID", "PROGRAM_SOURCE_ID", "PROGRAM_AIRING_TYPE_ID",
    "CATEGORY_ID", "CAPTION_ID", "PROGRAM_COLOR_TYPE_ID", "MASTER_TITLE",
    "RELEASE_YEAR", "EPISODE_TITLE", "EPISODE_NUMBER", "STEREO_ENABLED_YN",
    "STAR_RATING", "SERIES_YN", "RATING_ID_TV_US", "RATING_ID_MOVIE_US",
    "SERIES_MASTER_YN", "PARENT_PROGRAM_ID", "RUNTIME", "HDTV_YN", "BRACKET_TEXT",
    "PART_NUMBER", "PART_TOTAL", "ORIGINAL_ADT", "SUBTITLE", "EVENT_DATE", "TAG",
    "Cosmo_program_id", "link_region_id", "status_code",
]

BIGINT_COLUMNS = [
    "PROGRAM_ID", "SUBCATEGORY_ID", "PROGRAM_SOURCE_ID", "PROGRAM_AIRING_TYPE_ID",
    "CATEGORY_ID", "CAPTION_ID", "PROGRAM_COLOR_TYPE_ID", "EPISODE_NUMBER",
    "STAR_RATING", "RATING_ID_TV_US", "RATING_ID_MOVIE_US", "PARENT_PROGRAM_ID",
    "RUNTIME", "PART_NUMBER", "PART_TOTAL", "Cosmo_program_id", "link_region_id",
]
INT_COLUMNS = ["RELEASE_YEAR"]
TIMESTAMP_COLUMNS = ["EVENT_DATE", "ORIGINAL_ADT"]

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in CATALOGUE_COLUMNS])

NULL_TOKEN = "NULL"
INTEGER_PATTERN = r"^-?[0-9]+\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


def null_token(c: Column, tokens: tuple[str, ...] = (NULL_TOKEN,)) -> Column:
    """Turn the missing-value text tokens into real nulls."""
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)


def parse_integer(c: Column, to: str = "bigint") -> Column:
    """Decimal digits with an optional minus sign; anything else is null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(to))


def parse_air_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.SSS]`` text to a zoneless timestamp, else null."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def type_catalogue(raw: DataFrame) -> DataFrame:
    """Type every column of the raw catalogue, keeping names and order."""
    out = []
    for name in CATALOGUE_COLUMNS:
        c = null_token(F.col(name))
        if name in BIGINT_COLUMNS:
            c = parse_integer(c, "bigint")
        elif name in INT_COLUMNS:
            c = parse_integer(c, "int")
        elif name in TIMESTAMP_COLUMNS:
            c = parse_air_time(c)
        out.append(c.alias(name))
    return raw.select(*out)


def read_catalogue_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read the dump as CSV with its declared all-text schema (no inference)."""
    return (spark.read.schema(RAW_SCHEMA).option("header", str(header).lower())
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def ingest_catalogue(spark: SparkSession, raw: DataFrame, out_path: str) -> dict:
    """Type the dump, keep distinct rows, write Parquet, read back and compare.

    Returns the written and re-read row counts; they must agree.
    """
    typed = type_catalogue(raw).distinct()
    typed.write.mode("overwrite").parquet(out_path)
    back = spark.read.parquet(out_path)
    written = back.count()
    expected = typed.count()
    if written != expected:
        raise RuntimeError(f"catalogue round trip lost rows: {expected} -> {written}")
    return {"rows": written}


def catalogue_ingest(raw: DataFrame) -> DataFrame:
    """The typed catalogue table: one row per distinct row after typing."""
    return type_catalogue(raw).distinct()


def _typed_catalogue_select() -> str:
    parts = []
    for name in CATALOGUE_COLUMNS:
        q = f'"{name}"'
        if name in BIGINT_COLUMNS or name in INT_COLUMNS:
            to = "BIGINT" if name in BIGINT_COLUMNS else "INTEGER"
            parts.append(f"CASE WHEN regexp_full_match({q}, '-?[0-9]+') "
                         f"THEN TRY_CAST({q} AS {to}) END AS {q}")
        elif name in TIMESTAMP_COLUMNS:
            parts.append(f"CASE WHEN regexp_full_match({q}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                         f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{3}})?') "
                         f"THEN TRY_CAST({q} AS TIMESTAMP) END AS {q}")
        else:
            parts.append(f"CASE WHEN {q} = 'NULL' THEN NULL ELSE {q} END AS {q}")
    return "SELECT " + ",\n  ".join(parts) + "\nFROM program_catalog"


# DuckDB SQL of every catalogue row typed (not deduplicated), and of the
# typed, distinct catalogue table; the other test queries build on these.
CATALOGUE_ROWS_SQL = _typed_catalogue_select()
CATALOGUE_INGEST_SQL = f"SELECT DISTINCT * FROM (\n{CATALOGUE_ROWS_SQL}\n)"
