"""Business codes and small value rules used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Programme category names by CATEGORY_ID; any other code is UNKNOWN.
CATEGORY_NAMES = {1: "MOVIES", 2: "SPORTS", 3: "KIDS", 4: "NEWS", 5: "LIFESTYLE",
                  8: "FOOD", 9: "MUSIC"}
UNKNOWN_CATEGORY = "UNKNOWN"

# Categories of the preference and audience jobs.
EPISODE_CATEGORIES = (3, 4, 5, 8)    # kids, news, lifestyle, food
PROFILE_CATEGORIES = (3, 5, 8)       # kids, lifestyle, food

# Genre (SUBCATEGORY_ID) columns of the viewer genre profile, in order.
PROFILE_GENRES = (11, 44, 15, 52, 12, 16, 21, 17, 28, 54, 45, 23)
PROFILE_COLUMNS = [f"{g}_DURATION" for g in PROFILE_GENRES] + ["ALL_ELSE_DURATION"]

SURF_SECONDS = 300          # a surf is a tune of at most five minutes
FULL_SHOW_SHARE = 0.7       # a full show is more than 70% of the runtime


def category_name(category_id: Column) -> Column:
    mapping = F.create_map(*[x for k, v in CATEGORY_NAMES.items()
                             for x in (F.lit(k).cast("bigint"), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, category_id.cast("bigint")),
                      F.lit(UNKNOWN_CATEGORY))


def surf_flag(surftime: Column) -> Column:
    """1 when the tune lasted at most five minutes; a null surf time gives 0."""
    return F.when(surftime <= SURF_SECONDS, 1).otherwise(0)


def full_show_flag(duration: Column, runtime: Column) -> Column:
    """1 when more than 70% of the runtime was watched; nulls give 0."""
    return F.when(duration > F.lit(FULL_SHOW_SHARE) * runtime, 1).otherwise(0)


def cap(value: Column, limit: Column) -> Column:
    """The value, or the limit when the value is above it (nulls pass through)."""
    return F.when(value > limit, limit).otherwise(value)


def non_negative(value: Column) -> Column:
    """Null and negative amounts count as 0."""
    return F.when(value > 0, value).otherwise(F.lit(0)).cast("bigint")


def dominant_column(names: list[str]) -> Column:
    """Name of the row's largest column; the first one wins a tie."""
    values = F.array(*[F.col(n).cast("double") for n in names])
    labels = F.array(*[F.lit(n) for n in names])
    pos = F.array_position(values, F.array_max(values)).cast("int")
    return F.element_at(labels, pos)
