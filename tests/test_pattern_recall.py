from paysentinel.plans.pattern_recall import pattern_recall


def test_recall_counts_accounts_and_keeps_zeros(spark):
    known = spark.createDataFrame([(1, "a", "burst"), (2, "a", "burst"), (3, "b", "burst"), (4, "c", "night")], "txn_id long, user_id string, pattern string")
    hits = spark.createDataFrame([(1, 1), (1, 2), (1, 99), (2, 4)], "checker_order int, txn_id long")
    config = spark.createDataFrame([(1, "one"), (2, "two"), (12, "model")], "checker_order int, checker_name string")
    found = pattern_recall(known, hits, config, ["burst", "night", "none"]).collect()
    assert {(r["pattern"], r["checker_name"]): (r["accounts"], r["caught"], r["recall"]) for r in found} == {
        ("burst", "one"): (2, 1, 0.5), ("burst", "two"): (2, 0, 0.0), ("night", "one"): (1, 0, 0.0),
        ("night", "two"): (1, 1, 1.0), ("none", "one"): (0, 0, None), ("none", "two"): (0, 0, None),
    }
