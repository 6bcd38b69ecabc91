from promptledger.operators.sequence import with_prior_count_and_last


def test_large_ids_carry_over_partitions_without_hits(spark):
    big = 2**60 + 5
    rows = [(1, True, big), *((k, False, None) for k in range(2, 400))]
    frame = spark.createDataFrame(rows, "place bigint, hit boolean, id bigint")
    found = with_prior_count_and_last(frame, ["place"], "hit", "id", "before", "last", ["place"]).collect()
    assert {(r.before, r.last) for r in found if r.place > 1} == {(1, big)}
    assert [(r.before, r.last) for r in found if r.place == 1] == [(0, None)]
