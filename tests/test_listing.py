from datetime import datetime

import pytest

from promptledger.operators import listing
from promptledger.schemas import REQUEST_LOGS_SCHEMA


@pytest.fixture(scope="module")
def five_rows(spark):
    # made-up log rows for the test, with one row of nulls
    rows = [
        (1, "gemini", "a", "p1", "o1", 1.0, "ok", datetime(2024, 1, 9, 23, 59, 59), None, None),
        (2, "gemini", "b", "p2", "o2", 2.0, "ok", datetime(2024, 1, 10, 0, 0, 0), None, None),
        (3, "Gemini", "a", "p3", None, 3.0, "ok", datetime(2024, 1, 10, 12, 0, 0), None, None),
        (4, "gemini", "a", "p4", "o4", 4.0, "ok", datetime(2024, 1, 10, 12, 0, 0), None, None),
        (5, "local", "b", "p5", "o5", 5.0, "ok", datetime(2024, 1, 11, 0, 0, 0), None, None),
        (6, None, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, REQUEST_LOGS_SCHEMA)


@pytest.mark.parametrize(
    "args, ids",
    [
        ({}, [5, 4, 3, 2, 1, 6]),
        ({"model": ""}, [5, 4, 3, 2, 1, 6]),
        ({"model": "a", "provider": "gemini"}, [4, 1]),
        ({"date_from": "2024-01-10"}, [5, 4, 3, 2]),
        ({"date_to": "2024-01-10"}, [2, 1]),
        ({"date_from": "junk", "date_to": "20240110"}, [2, 1]),
        ({"date_to": "2024-01"}, [5, 4, 3, 2, 1, 6]),
        ({"date_from": "2024-01-10T05:00:00+05:00"}, [5, 4, 3, 2]),
        ({"date_from": "2024-01-11", "date_to": "2024-01-10"}, []),
        ({"date_from": "2024-W02-3"}, [5, 4, 3, 2]),
        ({"date_to": "2024-3-5"}, [5, 4, 3, 2, 1, 6]),
    ],
)
def test_listing_arguments_and_order(five_rows, args, ids):
    got = [r.id for r in listing.list_requests(five_rows, **args).collect()]
    assert got == ids


def test_positions_are_total_and_consecutive(five_rows):
    newest = {r.id: r.position for r in listing.log_positions(five_rows.repartition(3), True).collect()}
    assert newest == {5: 1, 4: 2, 3: 3, 2: 4, 1: 5, 6: 6}
    oldest = {r.id: r.position for r in listing.log_positions(five_rows.repartition(4), False).collect()}
    assert oldest == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}


def test_latest_is_a_ranked_prefix(five_rows):
    got = [(r.rank, r.id) for r in listing.latest_requests(five_rows, 3).collect()]
    assert got == [(1, 5), (2, 4), (3, 3)]
