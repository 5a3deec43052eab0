"""Text crosses files unchanged: trailing blanks, empty text and line ends."""

from __future__ import annotations
from eventcast.sources.trial_log import parse_trial_lines

# Made up for the test.
TEXTS = ["West", "West ", " West", "", None]


def test_one_trailing_carriage_return_is_removed(spark):
    line = "2018-06-05 01:02:03,004 INFO ,West,Ridge,0.42,3,WeekDay"
    lines = spark.createDataFrame([(line,), (f"{line}\r",), (f"{line}\r\r",)], "line string")
    trials, rejected = parse_trial_lines(lines)
    assert (trials.count(), rejected.count()) == (2, 1)
