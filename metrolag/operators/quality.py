"""Daily data quality rules for the processed facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS, SERVICE_HOURS

MIN_ROWS = 1000
MIN_UNIQUE_SHARE = 0.95

# Row-level rules. A date passes a rule only if all of its rows satisfy it.
ROW_RULES = {
    "station_complete": "station IS NOT NULL",
    "prev_station_complete": "prev_station IS NOT NULL",
    "duration_range": "avg_duration BETWEEN 30 AND 300",
    "hour_range": f"hour BETWEEN {SERVICE_HOURS[0]} AND {SERVICE_HOURS[-1]}",
}


def evaluate_rules(facts: DataFrame) -> DataFrame:
    """Return one row per date and rule, with the ``observed`` count or ratio and whether the rule ``passed``."""
    key_counts = facts.groupBy("service_date", *SEGMENT_KEYS, "hour").agg(
        F.count("*").alias("rows"),
        *(F.count_if(F.expr(expr)).alias(rule) for rule, expr in ROW_RULES.items()),
    )
    daily_counts = key_counts.groupBy("service_date").agg(
        F.count_if(F.col("rows") == 1).alias("unique"),
        *(F.sum(name).alias(name) for name in ("rows", *ROW_RULES)),
    )

    def build_result(rule: str, observed: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            observed.alias("observed"),
            passed.alias("passed"),
        )

    row_count = F.col("rows")
    unique_share = F.col("unique") / row_count
    results = F.array(
        build_result("row_count", row_count.cast("double"), row_count > MIN_ROWS),
        *(
            build_result(rule, F.col(rule) / row_count, F.col(rule) == row_count)
            for rule in ROW_RULES
        ),
        build_result("key_uniqueness", unique_share, unique_share > MIN_UNIQUE_SHARE),
    )
    return daily_counts.select("service_date", F.inline(results))


def summarise_failed_rules(results: DataFrame) -> DataFrame:
    """Return one row per date with a sorted ``failed_rules`` array, which may be empty."""
    failed_rules = F.collect_list(F.when(~F.col("passed"), F.col("rule")))
    return results.groupBy("service_date").agg(
        F.array_sort(failed_rules).alias("failed_rules")
    )
