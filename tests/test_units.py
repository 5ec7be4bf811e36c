"""Worked examples and properties on small rows built here."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from annolytics.functions import text as tx
from annolytics.functions.stats import _chi2_sf
from annolytics.operators import classify
from annolytics.operators import demographics as demo
from annolytics.operators import features as feat
from annolytics.operators import ordering, prep, profiles, rules, votes
from annolytics.operators import raters as rt
from annolytics.operators import text as text_ops
from annolytics.sources import annotations as src


def test_majority_vote_examples(spark):
    rows = [("a", "YES")] * 4 + [("a", "no")] * 2 + [("b", "yes")] * 3 + [("b", "NO")] * 3
    rows += [("c", "YES")] + [("c", "NO")] * 4 + [("c", None)] + [("d", "UNSURE"), ("d", "yes ")]
    df = spark.createDataFrame(rows, "text string, label string")
    got = {r["text"]: r for r in votes.majority_vote(df).collect()}
    assert set(got) == {"a", "c"}  # b ties; d has no yes and no 'no' votes, so it ties at 0-0
    assert got["a"]["final_label"] == "yes" and got["a"]["agreement_ratio"] == pytest.approx(4 / 6)
    assert got["c"]["final_label"] == "no" and got["c"]["annotator_count"] == 6
    assert got["c"]["agreement_ratio"] == pytest.approx(4 / 6)


def test_chi_square_yates_and_p_values(spark):
    cells = [("g", "a", "yes", 10), ("g", "a", "no", 20), ("g", "b", "yes", 20), ("g", "b", "no", 10)]
    table = spark.createDataFrame(cells, "attribute string, value string, label string, count long")
    row = demo.chi_square(table).first()
    assert row["statistic"] == pytest.approx(5.4)
    assert row["dof"] == 1
    assert row["p_value"] == pytest.approx(math.erfc(math.sqrt(5.4 / 2)))
    x = [3.841458820694124, 5.991464547107979, 7.814727903251178, 9.487729036781154]
    assert list(_chi2_sf(__import__("numpy").array(x), __import__("numpy").array([1.0, 2, 3, 4]))) == pytest.approx([0.05] * 4)


def test_chi_square_without_yates_on_larger_grid(spark):
    cells = [("g", v, lab, n) for v, lab, n in [("a", "yes", 10), ("a", "no", 20), ("b", "yes", 20), ("b", "no", 10),
                                                  ("c", "yes", 5), ("c", "no", 5)]]
    row = demo.chi_square(spark.createDataFrame(cells, "attribute string, value string, label string, count long")).first()
    n, rt_, ct = 70, {"a": 30, "b": 30, "c": 10}, {"yes": 35, "no": 35}
    want = sum((c[3] - rt_[c[1]] * ct[c[2]] / n) ** 2 / (rt_[c[1]] * ct[c[2]] / n) for c in cells)
    assert row["statistic"] == pytest.approx(want) and row["dof"] == 2
    assert row["p_value"] == pytest.approx(math.exp(-want / 2))


def test_clean_text_examples(spark):
    df = spark.createDataFrame([("@joão x",), ("a...b 3.5",), ("<b>hi</b> &amp; &#39;x&#x27; http://t.co/a b",)], "t string")
    got = [r[0] for r in df.select(tx.clean_text(F.col("t"))).collect()]
    assert got == ["USER x", "a. .. b 3. 5", "hi & 'x' URL b"]


def test_white_space_pieces(spark):
    df = spark.createDataFrame([(" a b ",), ("",), ("a",), ("a  b",), ("   ",)], "t string")
    assert [r[0] for r in df.select(tx.white_space_pieces(F.col("t"))).collect()] == [3, 0, 1, 2, 1]


def test_sentiment_sequence_example(spark):
    lex = spark.createDataFrame([("good", 1.0), ("bad", -0.5)], "word string, valence double").select(
        "word", F.col("valence").cast("decimal(6,3)").alias("valence"))
    posts = spark.createDataFrame([("good day. nothing here! bad?",), ("",), ("good.",)], "text string")
    got = {r["text"]: r for r in feat.sentiment_sequence(posts, lex).collect()}
    r = got["good day. nothing here! bad?"]
    assert r["sentiment_variance"] == pytest.approx(0.583333, abs=1e-6)
    assert (r["sentiment_range"], r["sentiment_shift"], r["all_positive"], r["all_negative"], r["mixed"]) == (1.5, -1.5, 0, 0, 1)
    assert tuple(got[""])[1:] == (0.0, 0.0, 0.0, 0, 0, 0)
    assert got["good."]["all_positive"] == 1 and got["good."]["sentiment_variance"] == 0.0


def test_emotion_summary_example(spark):
    wide = spark.createDataFrame(
        [("t", 2, 0, 0, 2, 0, 0, 0, 0, 3, 0), ("z", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)],
        "text string, " + ", ".join(f"{e} long" for e in feat.EMOTION_COLUMNS))
    got = {r["text"]: r for r in feat.emotion_summary(wide).collect()}
    assert (got["t"]["neg_pos_ratio"], got["t"]["emotional_complexity"], got["t"]["dominant_emotion"]) == (3.0, 2, "anger")
    assert got["z"]["dominant_emotion"] == "none"


def test_ordinal_ids_dense_and_partition_free(spark):
    df = spark.createDataFrame([(i * 7 % 101, "k%d" % (i % 3)) for i in range(101)], "v long, g string")
    a = {(r["g"], r["v"]): r["n"] for r in ordering.ordinal_ids(df, ["v"], "n", restart_cols=["g"], buckets=5).collect()}
    b = {(r["g"], r["v"]): r["n"] for r in ordering.ordinal_ids(df.repartition(9), ["v"], "n", restart_cols=["g"], buckets=13).collect()}
    assert a == b
    for g in ("k0", "k1", "k2"):
        vals = sorted(v for (gg, v) in a if gg == g)
        assert [a[(g, v)] for v in vals] == list(range(1, len(vals) + 1))


def test_running_totals(spark):
    df = spark.createDataFrame([(float(i), i % 4) for i in range(50)], "s double, n long")
    got = {r["s"]: r["n_cum"] for r in ordering.running_totals(df, "s", ["n"], buckets=6).collect()}
    acc = 0
    for i in range(50):
        acc += i % 4
        assert got[float(i)] == acc


def test_knn_bias_confidence_example(spark):
    raters = spark.createDataFrame([("a", 1, 1, 0.1), ("b", 2, 1, 0.2), ("c", 3, 4, 0.3)],
                                   "annotator_id string, position long, code int, predicted_sexist_rate double")
    got = {r["annotator_id"]: r for r in rt.knn_bias(raters, ["code"], k=1).collect()}
    assert [got[k]["bias_confidence"] for k in "abc"] == pytest.approx([0.5, 0.5, 1 / 3])
    # places by (distance, position): for a and b the list is a, b, c; place 2 is b
    assert got["a"]["demographic_knn_bias"] == pytest.approx(0.2)
    assert got["c"]["demographic_knn_bias"] == pytest.approx(0.1)


def test_rater_label_stats_golden(spark):
    rows = [("r395", i < 7) for i in range(10)] + [("r396", i < 5) for i in range(16)]
    df = spark.createDataFrame([(r, int(y)) for r, y in rows], "annotator_id string, y int")
    got = {r["annotator_id"]: r for r in profiles.rater_label_stats(df, ["annotator_id"]).collect()}
    assert (got["r395"]["mean_label"], got["r395"]["label_variance"], got["r395"]["label_entropy"]) == pytest.approx(
        (0.7, 0.233333, 0.881291), abs=1e-6)
    assert got["r396"]["label_entropy"] == pytest.approx(0.896038, abs=1e-6)


def test_rule_miner_matches_brute_force(spark):
    # Made-up transactions for the test.
    base = [["Gender=F", "Label=YES", "a", "b"], ["Gender=M", "Label=NO", "a"], ["Gender=F", "Label=YES", "b", "c"],
            ["Gender=F", "Label=NO", "a", "b", "c"], ["Gender=M", "Label=YES", "c"], ["Label=NO"]]
    rows = [(i, sorted(t)) for i, t in enumerate(base * 3)] + [(0, sorted(base[0]))]
    tx = spark.createDataFrame(rows, "row_id long, items array<string>")
    got = {(tuple(r["lhs"]), r["rhs"]): (r["count"], r["confidence"]) for r in rules.mine_label_rules(tx, 0.1, 0.5, 3).collect()}
    uniq = {}
    for rid, items in rows:
        uniq.setdefault(rid, [items, 0])[1] += 1
    n = sum(w for _, w in uniq.values())
    want = {}
    for label in ("Label=YES", "Label=NO"):
        for size in range(4):
            for combo in {c for items, _ in uniq.values() for c in itertools.combinations([i for i in items if not i.startswith("Label")], size)}:
                cx = sum(w for items, w in uniq.values() if set(combo) <= set(items))
                cxy = sum(w for items, w in uniq.values() if set(combo) <= set(items) and label in items)
                if cxy / n >= 0.1 and cxy / cx >= 0.5:
                    want[(combo, label)] = (cxy, cxy / cx)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == v[0] and got[k][1] == pytest.approx(v[1])


def test_smote_balances_between_neighbours(spark):
    rows = [("n%d" % i, float(i % 7), float(i % 5), "no") for i in range(30)] + [("y%d" % i, 10.0 + i, 3.0 * i, "yes") for i in range(8)]
    df = spark.createDataFrame(rows, "text string, a double, b double, lab string")
    out = prep.smote(df, "text", ["a", "b"], "lab", k=3, seed=5).collect()
    counts = {}
    for r in out:
        counts[r["lab"]] = counts.get(r["lab"], 0) + 1
    assert counts["yes"] == counts["no"] == 30
    minority = [(10.0 + i, 3.0 * i) for i in range(8)]
    for r in out:
        if r["synthetic"]:
            x, y = r["features"]
            assert any(
                min(p[0], q[0]) - 1e-9 <= x <= max(p[0], q[0]) + 1e-9 and min(p[1], q[1]) - 1e-9 <= y <= max(p[1], q[1]) + 1e-9
                for p in minority for q in minority if p != q
            )
    again = sorted(tuple(r["features"]) for r in prep.smote(df.repartition(3), "text", ["a", "b"], "lab", k=3, seed=5).collect())
    assert again == sorted(tuple(r["features"]) for r in out)


def test_exact_neighbours_match_brute_force(spark):
    rnd = __import__("random").Random(3)
    pts = []
    for _ in range(250):
        if pts and rnd.random() < 0.25:
            pts.append(rnd.choice(pts))  # repeated vectors
        else:
            pts.append(tuple(float(rnd.randint(0, 4)) if rnd.random() < 0.5 else rnd.gauss(0, 2) for _ in range(5)))
    multiplicity = {}
    for p in pts:
        multiplicity[p] = multiplicity.get(p, 0) + 1
    vecs = [(i + 1, list(p), m) for i, (p, m) in enumerate(sorted(multiplicity.items()))]
    df = spark.createDataFrame(vecs, "v long, f array<double>, m long")
    slots = 5
    got = {}
    for r in prep.exact_neighbours(df, 5, slots).collect():
        got.setdefault(r["v"], {})[r["slot"]] = r["g"]
    for v, f, m in vecs:
        needed = slots - (m - 1)
        want = []
        for d, j, mj in sorted((math.dist(f, g), j, mj) for j, g, mj in vecs if j != v):
            want += [d] * mj
        want = want[:max(needed, 0)]
        have = [math.dist(f, got.get(v, {})[s]) for s in sorted(got.get(v, {}))]
        assert have == pytest.approx(want)


def test_neighbours_across_cells(spark):
    rnd = __import__("random").Random(5)
    pts = sorted({(float(rnd.randint(0, 9)), rnd.gauss(0, 3), float(rnd.randint(0, 2))) for _ in range(120)}, key=hash)
    df = spark.createDataFrame([(i + 1, list(p), 1 + i % 3) for i, p in enumerate(pts)], "v long, f array<double>, m long")
    asked = df.filter("v % 4 = 0").select("v")
    expected = set()
    for i, p in enumerate(pts):
        if (i + 1) % 4 == 0:
            near = sorted((math.dist(p, q), j) for j, q in enumerate(pts) if j != i)
            rows = [pts[j] for _, j in near for _ in range(1 + j % 3)][:4 - i % 3]
            expected |= {(i + 1, slot + 1, q) for slot, q in enumerate(rows)}
    got = prep.exact_neighbours(df, 3, 4, wanted=asked, cell_size=15).collect()
    assert len(got) == len(expected) and {(r["v"], r["slot"], tuple(r["g"])) for r in got} == expected


def test_stratified_split_counts_and_copies(spark):
    rows = [(i, "yes" if i % 3 else "no") for i in range(200)] + [(5, "yes"), (7, "yes")] + [(i, None) for i in range(300, 311)]
    df = spark.createDataFrame(rows, "row_id long, label string")
    out = prep.stratified_split(df, "row_id", F.col("label"), 0.8, 42).collect()
    assert len(out) == len(rows)
    side = {}
    for r in out:
        assert side.setdefault(r["row_id"], r["part"]) == r["part"]
    for lab, n in (("yes", 135), ("no", 67), (None, 11)):
        assert sum(side[i] == "train" for i, l in rows if l == lab) == math.ceil(0.8 * n)
    again = {r["row_id"]: r["part"] for r in prep.stratified_split(df.repartition(5), "row_id", F.col("label"), 0.8, 42).collect()}
    assert again == side


def test_missing_required_column_fails(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "row_id long, tweet string")
    path = str(tmp_path / "t")
    df.write.parquet(path + "/tweet_annotations.parquet")
    with pytest.raises(src.MissingColumnError):
        src.read_split(spark, path, "train")


def test_csv_round_trip(spark, tmp_path):
    # Made-up texts with commas, quotes and a newline.
    df = spark.createDataFrame([(1, 'a, "b"\nc', None), (2, "plain", 0.5)], "id long, text string, score double")
    out = str(tmp_path / "csv")
    src.write_csv(df, out)
    back = src.read_csv(spark, out, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def _user_cf_brute_force(rows, nn):
    visible = {}
    for r, i, y, role in rows:
        if role in ("train", "known"):
            visible.setdefault(r, []).append(y)
    means = {r: sum(v) / len(v) for r, v in visible.items()}
    known = {(r, i): y - means[r] for r, i, y, role in rows if role == "known"}
    train = {(r, i): y - means[r] for r, i, y, role in rows if role == "train"}
    sums = {}
    for (u, i), cu in known.items():
        for (v, j), cv in train.items():
            if i == j:
                d = sums.setdefault((u, v), [0.0, 0.0, 0.0])
                d[0] += cu * cv
                d[1] += cu * cu
                d[2] += cv * cv
    sims = {}
    for (u, v), (dot, nu, nv) in sums.items():
        if nu > 0 and nv > 0:
            sims.setdefault(u, []).append((-dot / math.sqrt(nu * nv), v))
    out = {}
    for r, i, y, role in rows:
        if role != "hidden":
            continue
        if r not in means:
            out[(r, i)] = None
            continue
        num = den = 0.0
        for neg_s, v in sorted(sims.get(r, []))[:nn]:
            if (v, i) in train:
                num += -neg_s * train[(v, i)]
                den += abs(neg_s)
        out[(r, i)] = means[r] + (num / den if den else 0.0)
    return out


def test_cross_validation_scores_every_grid_point(spark):
    rows = spark.createDataFrame([(i, float(i % 2), i % 2 + (i * 7919 % 100) / 80) for i in range(200)], "key long, label double, x double")
    grid = {f"mtry={m}": classify.forest(5, m, 3) for m in (1, 2)}
    got = classify.cross_validate(classify.with_vector(rows.withColumn("y", F.col("x") * 2), ["x", "y"]), grid, folds=3).collect()
    assert {r["grid_point"] for r in got} == set(grid) and sum(r["best"] for r in got) == 1
    assert all(0.8 < r["auc"] <= 1 for r in got)


def test_forest_tells_a_small_group_apart(spark):
    rows = spark.createDataFrame([(float(i < 10), float(i % 2), float(i < 10 or i % 2)) for i in range(2000)],
                                 "flag double, odd double, label double")
    train = classify.with_vector(rows, ["flag", "odd"])
    scored = classify.positive_probability(classify.forest(20, 2).fit(train).transform(train))
    got = scored.filter("flag = 1 and odd = 0").collect()
    assert len(got) == 5 and all(r["p_yes"] > 0.8 for r in got)


def test_tree_keeps_a_small_pure_group(spark):
    rows = spark.createDataFrame([(float(i), float(i < 10 or i % 2)) for i in range(2000)], "x double, label double")
    train = classify.with_vector(rows, ["x"])
    got = classify.positive_probability(classify.fit_tree(train).transform(train)).filter("x < 8").collect()
    assert len(got) == 8 and all(r["p_yes"] > 0.9 for r in got)


def test_whole_word_needs_no_word_character_beside_it(spark):
    texts = ["a c++ b", "c++", "xc++", "c+", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(tx.has_whole_word(F.col("text"), "c++")).collect()] == [True, True, False, False, False, None]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def test_emotions_keep_words_beside_their_post(spark):
    posts = spark.createDataFrame([("Joy and fear, joy",), ("nothing",), ("",)], "text string").distinct()
    lexicon = spark.createDataFrame([("joy", "joy"), ("joy", "positive"), ("fear", "fear")], "word string, emotion string")
    hits = feat.emotion_counts(posts, lexicon)
    got = {(r["text"], r["emotion"]): r["hits"] for r in hits.collect()}
    assert len(got) == 30 and {k: n for k, n in got.items() if n} == {
        ("Joy and fear, joy", e): 1 for e in ("joy", "positive", "fear")}
    assert physical_plan(hits).count("Exchange hashpartitioning(text") == 1 and "doc_key" not in physical_plan(hits)


def test_panel_means_leave_rows_of_a_rater_in_place(spark):
    rows = spark.createDataFrame([("a", "r1"), ("a", "r2"), ("b", "r1"), ("b", "new")], "text string, annotator_id string")
    raters = spark.createDataFrame([("r1", 0.5), ("r2", 1.0)], "annotator_id string, mean_label double")
    means = demo.panel_feature_means(rows, raters, "text", "annotator_id", ["mean_label"])
    assert {r["text"]: r["agg_mean_label"] for r in means.collect()} == {"a": 0.75, "b": 0.5}
    assert "hashpartitioning(annotator_id" not in physical_plan(means)


@pytest.mark.parametrize("max_lookup", [0, 100])
def test_tokens_are_looked_up_in_their_row(spark, max_lookup):
    posts = spark.createDataFrame([("The cats ran 12 miles",), ("the 7",), ("",), (None,)], "text string")
    stop = spark.createDataFrame([("the",)], "word string")
    stems = spark.createDataFrame([("cats", "cat"), ("miles", "mile")], "token string, stem string")
    docs = text_ops.process_tokens(posts, stop, stems, max_lookup=max_lookup)
    assert {r["text"]: r["tokens"] for r in docs.collect()} == {
        "The cats ran 12 miles": ["cat", "ran", "mile"], "the 7": [], "": [], None: []}
    assert ("Exchange" in physical_plan(docs)) == (max_lookup == 0)


def test_class_terms_and_keyness_count_terms_across_posts(spark):
    docs = spark.createDataFrame([("1", "yes", ["a", "a", "b"]), ("2", "yes", ["a"]), ("3", "no", ["b", "c"]), ("4", "no", [])],
                                 "doc_key string, final_label string, tokens array<string>")
    top = text_ops.class_top_terms(docs)
    got = {(r["final_label"], r["term"]): (r["rank"], r["total_weight"], r["mean_weight"]) for r in top.collect()}
    half, quarter = math.log10(2), math.log10(4)
    want = {("yes", "a"): (1, 3 * half), ("yes", "b"): (2, half), ("no", "c"): (1, quarter), ("no", "b"): (2, half)}
    assert {k: v[0] for k, v in got.items()} == {k: rank for k, (rank, _) in want.items()}
    assert {k: v[1:] for k, v in got.items()} == {k: pytest.approx((total, total / 2)) for k, (_, total) in want.items()}
    key = text_ops.keyness(text_ops.term_occurrences(docs), docs)
    assert {r["term"]: (r["yes_count"], r["no_count"]) for r in key.collect()} == {"a": (3, 0), "b": (1, 1), "c": (0, 1)}
    assert "hashpartitioning(doc_key" not in physical_plan(top) + physical_plan(key)


def test_forest_with_deep_trees_finds_the_informative_feature(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 97), float(i % 97 < 40)) for i in range(4000)],
                                 "noise double, signal double, label double")
    train = classify.with_vector(rows, ["noise", "signal"])
    model = classify.forest(30, 1).fit(train)
    importance = model.featureImportances.toArray()
    assert abs(importance.sum() - 1) < 1e-9 and importance[1] > 0.8
    scored = classify.positive_probability(model.transform(train))
    assert scored.filter((F.col("p_yes") > 0.5) == (F.col("label") == 1)).count() > 3800
    again = classify.positive_probability(classify.forest(30, 1).fit(train).transform(train))
    assert [r.p_yes for r in scored.collect()] == [r.p_yes for r in again.collect()]
