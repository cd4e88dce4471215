"""Column expressions built only from Spark's built-in functions (JVM-side, codegen-friendly)."""

from marquee.functions.columns import (
    fn_cast, fn_period_bucket, fn_profit_percent, fn_split_element, fn_word_count,
    fn_year, fn_year_from_text, space_word_count, utc_date, utc_month_start, utc_year,
    whitespace_word_count, word_tokens,
)

__all__ = [
    "fn_cast", "fn_period_bucket", "fn_profit_percent", "fn_split_element", "fn_word_count",
    "fn_year", "fn_year_from_text", "space_word_count", "utc_date", "utc_month_start",
    "utc_year", "whitespace_word_count", "word_tokens",
]
