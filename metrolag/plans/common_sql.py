"""SQL fragments shared by the DuckDB reference queries."""


def whole_number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS INT) END"


def run_seconds(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,4}}:[0-9]{{1,4}}')
        THEN split_part({text}, ':', 1)::INT * 60 + split_part({text}, ':', 2)::INT ELSE 0 END"""


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def hour_category(is_weekend: str, hour: str) -> str:
    return f"""CASE WHEN {is_weekend} THEN 'weekend' WHEN {hour} IN (7, 8, 18, 19) THEN 'rush_hour'
        WHEN {hour} >= 22 OR {hour} < 5 THEN 'late_night' ELSE 'normal' END"""


def time_category(timestamp: str) -> str:
    return hour_category(f"isodow({timestamp}) > 5", f"hour({timestamp})")
