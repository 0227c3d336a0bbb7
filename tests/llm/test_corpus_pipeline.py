import random

from corpus_pipeline import run


def test_each_stage_removes_what_it_should(spark, tmp_path):
    draw = random.Random(6)
    english = "the and of that with which house water morning people through light every should under garden".split()
    german = "der und das nicht mit welche haus wasser morgen leute durch licht jeder sollte unter garten".split()
    prose = lambda i, n=80: " ".join(draw.choice(english if i % 2 else german) + str(draw.randrange(9)) for _ in range(n))
    made = [(i, prose(i), "en" if i % 2 else "de", "web", 1) for i in range(60)]
    item = "which planet of the solar system has the largest number of moons today"
    made += [(100, made[3][1], "en", "web", 1), (101, "4711 0815 !!", "en", "web", 1), (102, None, "en", "web", 1),
             (103, f"{prose(1)} {item} {prose(1)}", "en", "web", 1), (104, item, "en", "web", 1)]
    spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert rows.keys() == {*range(60), 103}
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in rows.values())
