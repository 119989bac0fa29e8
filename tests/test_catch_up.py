"""Catch-up runs load every pending file, also when several share a date.

All delivery lines here are made up for the test.
"""

import datetime as dt

from cardwatch.plans.fraud import new_report_rows

HEADER = "transaction_id;transaction_date;amount;card_num;operation_type;operation_result;terminal_id"


def test_report_in_parts_keeps_alerts_of_the_same_rule(spark):
    when = dt.datetime(2024, 3, 1)
    schema = ("event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, "
              "report_dt timestamp_ntz, rule int")
    alert = lambda passport, rule: (when, passport, "f", "p", "t", when, rule)
    earlier = spark.createDataFrame([alert("a", 1)], schema)
    fresh = spark.createDataFrame([alert("b", 1)], schema)
    other = spark.createDataFrame([alert("c", 2)], schema)
    assert [r["passport"] for r in new_report_rows(fresh, earlier, by_rule=True).collect()] == ["b"]
    assert new_report_rows(other, earlier, by_rule=True).count() == 0
