from collections import Counter

from roadflow import schemas
from roadflow.sources import csvlog


def test_csv_round_trip_keeps_blanks_quotes_breaks_and_empty_text(spark, scratch):
    # Made-up log rows with awkward text: blanks, quotes, commas, a line break, empty text.
    rows = [(1, 5, "", None, 1.5, " J0101J0102 ", -1.0, None, 0.1),
            (2, None, 'a"b', "c,d", 1e-7, "x\ny", 1.0 / 3, 2.0, -0.0),
            (2, None, 'a"b', "c,d", 1e-7, "x\ny", 1.0 / 3, 2.0, -0.0),
            (None, None, None, None, None, None, None, None, None)]
    log = spark.createDataFrame(rows, schemas.LOG)
    csvlog.write_log_csv(log, scratch + "/log")
    back = csvlog.read_log_csv(spark, scratch + "/log").collect()
    assert Counter(map(tuple, back)) == Counter(rows)
