"""Text fields read out of logged strings: location state codes and device platforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def state_of(location: Column) -> Column:
    """First state code after the last ``', '`` of ``'Towns, STATES'``, trimmed; NULL without ``', '``."""
    states = F.substring_index(location, ", ", -1)
    first = F.trim(F.substring_index(states, "-", 1))
    return F.when(F.instr(location, ", ") > 0, first)


# Platform rules, tried in order; each matches when the user agent contains one of the markers
# (case-sensitive).  Any other text is "other"; a NULL user agent is "unknown".
PLATFORM_RULES = (
    ("ios", ("iPhone", "iPad")),
    ("android", ("Android",)),
    ("windows", ("Windows",)),
    ("mac", ("Macintosh",)),
    ("linux", ("Linux", "X11")),
)


def platform_of(user_agent: Column) -> Column:
    """Device platform of a user agent string by the first rule that fits."""
    out = F.when(user_agent.isNull(), F.lit("unknown"))
    for platform, markers in PLATFORM_RULES:
        cond = F.lit(False)
        for marker in markers:
            cond = cond | user_agent.contains(marker)
        out = out.when(cond, F.lit(platform))
    return out.otherwise(F.lit("other"))
