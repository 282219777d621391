"""Column expressions for parsing numbers from strings and formatting rankings as text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendrank.functions.time import to_local_timestamp

# Report format. The labels mean "window end time", "item id" and "item count".
REPORT_SEPARATOR = "========"
REPORT_TIME_LABEL = "窗口结束时间："
REPORT_ENTRY_FORMAT = "NO%s,商品id:%s,商品count：%s"

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ``text`` as an optionally signed ASCII integer. Return null if it is malformed or overflows ``data_type``.

    The regex check is needed because a cast alone would also accept surrounding whitespace.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def format_report(
    window_end_ms: Column, item_ids: Column, view_counts: Column, zone: str = "UTC"
) -> Column:
    """Format one window's report: a separator, the window end in ``zone``, and one line per item, numbered from 0."""
    local_end = to_local_timestamp(F.timestamp_millis(window_end_ms), zone).cast(
        "string"
    )
    entries = F.transform(
        item_ids,
        lambda item_id, index: F.format_string(
            f"{REPORT_ENTRY_FORMAT}\n", index, item_id, view_counts[index]
        ),
    )
    return F.concat(
        F.lit(f"{REPORT_SEPARATOR}\n{REPORT_TIME_LABEL}"),
        local_end,
        F.lit(".0\n"),
        F.array_join(entries, ""),
    )


def parse_report_window_end_ms(report: Column, zone: str = "UTC") -> Column:
    """Parse a report's window end as epoch milliseconds. An ambiguous DST time resolves to the earlier instant."""
    local_end = F.regexp_extract(report, f"{REPORT_TIME_LABEL}(.*)", 1)
    return F.unix_millis(F.concat(local_end, F.lit(f" {zone}")).cast("timestamp"))
