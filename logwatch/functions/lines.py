"""Column expressions over raw log lines.

A line looks like `HH:mm:ss.SSS [thread] LEVEL logger - message`, the level
padded to five characters.  Everything here is a JVM-side column expression,
so it runs inside whole-stage code generation and works unchanged on batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The layout of a well-formed line: clock, thread, level, logger, message.
LINE_PATTERN = (r"^(\d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] "
                r"(TRACE|DEBUG|INFO|WARN|ERROR) +(\S+) - (.*)$")

# The same layout for Java regular expressions: `.` also matches line
# separators, so a message is always the whole rest of the line.
JAVA_LINE_PATTERN = "(?s)" + LINE_PATTERN

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")
ALERT_LEVELS = ("WARN", "ERROR")

# Why a line was set aside.
EMPTY, BAD_TIME, MALFORMED = "empty", "bad_time", "malformed"


def strip_cr(c: Column) -> Column:
    """The value without one trailing carriage return (CRLF files)."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _int_at(c: Column, pos: int) -> Column:
    return c.substr(pos, 2).try_cast("int")


def parse_columns(value: Column, guard: bool = True) -> dict[str, Column]:
    """Fields of a line, keyed by output name.

    The pattern is tested once; the fields of a matching line are then cut by
    position, which the pattern makes unambiguous (a thread holds no `]`, a
    level is followed by spaces, a logger holds no space and is followed by
    ` - `).  Cheap checks of fixed positions run first and skip the pattern
    for most malformed lines.  With `guard`, the fields of a line that is not
    well-formed are null; without it they are meaningless, which is what a
    caller that has already filtered on `well_formed` wants, because the
    fields then cost no second pattern test.
    """
    body = strip_cr(value)
    fixed = ((F.length(body) >= 25) & (body.substr(3, 1) == ":") & (body.substr(6, 1) == ":")
             & (body.substr(13, 2) == " ["))
    matched = fixed & body.rlike(JAVA_LINE_PATTERN)
    clock = body.substr(1, 12)
    after_bracket = F.substring(body, 15, 1 << 30)
    thread = F.substring_index(after_bracket, "]", 1)
    rest = after_bracket.substr(F.length(thread) + 3, F.lit(1 << 30))
    level = F.substring_index(rest, " ", 1)
    after_level = F.ltrim(rest.substr(F.length(level) + 2, F.lit(1 << 30)))
    logger = F.substring_index(after_level, " ", 1)
    message = after_level.substr(F.length(logger) + 4, F.lit(1 << 30))
    in_range = (_int_at(body, 1) <= 23) & (_int_at(body, 4) <= 59) & (_int_at(body, 7) <= 59)
    well_formed = matched & in_range
    reject = (F.when(body == "", F.lit(EMPTY))
              .when(matched & ~in_range, F.lit(BAD_TIME))
              .when(~matched, F.lit(MALFORMED)))

    def only_ok(c: Column) -> Column:
        return F.when(well_formed, c) if guard else c

    return {
        "clock": only_ok(clock),
        "thread": only_ok(thread),
        "level": only_ok(level),
        "logger": only_ok(logger),
        "message": only_ok(message),
        "well_formed": well_formed,
        "reject_reason": reject,
    }


def clock_second(clock: Column) -> Column:
    """`HH:mm:ss`, the first eight characters of the clock."""
    return clock.substr(1, 8)


def clock_minute(clock: Column) -> Column:
    """`HH:mm`, the first five characters of the clock."""
    return clock.substr(1, 5)


def clock_millis(clock: Column) -> Column:
    """Milliseconds of the day of an `HH:mm:ss.SSS` clock."""
    return (clock.substr(1, 2).cast("long") * 3_600_000 + clock.substr(4, 2).cast("long") * 60_000
            + clock.substr(7, 2).cast("long") * 1_000 + clock.substr(10, 3).cast("long"))


def event_time(log_date: Column, clock: Column, extra_days: Column | int = 0) -> Column:
    """A UTC timestamp from a date and a clock, to the millisecond."""
    day = F.unix_date(log_date).cast("long") + extra_days
    return F.timestamp_millis(day * 86_400_000 + clock_millis(clock))


def is_continuation(value: Column) -> Column:
    """A stack-trace line: starts with a tab or with `Caused by: `."""
    body = strip_cr(value)
    return body.startswith("\t") | body.startswith("Caused by: ")


def positional_tokens(value: Column) -> dict[str, Column]:
    """The positional reading of a line, by whitespace-separated words.

    Drop one trailing CR and then trailing spaces, split on each single space
    keeping empty tokens, and take tokens 0 and 2.  `n_tokens` lets callers
    skip short lines instead of failing on them.
    """
    body = F.rtrim(strip_cr(value))
    tok = F.split(body, " ", -1)
    return {"n_tokens": F.size(tok), "tok0": F.get(tok, 0), "tok2": F.get(tok, 2)}
