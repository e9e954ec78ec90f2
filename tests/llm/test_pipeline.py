"""The whole corpus pipeline on a small table with odd rows."""

import corpus_pipeline

WORDS = ("harbour morning market bridge river stone paper winter garden engine letter window silver mountain station "
         "island forest number circle travel history kitchen summer village corner answer picture library").split()


def text(seed: int, n: int = 120) -> str:
    """Made-up prose that differs from other seeds."""
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 1) + i * i % 11) % len(WORDS)] + (str(seed) if i % 4 == 0 else "") for i in range(n)) + "."


def test_pipeline_on_odd_rows(spark, tmp_path):
    rows = [(i, text(i), "en", f"s{i % 3}", 700, "x", 1.0) for i in range(60)]
    rows += [(100, text(5), "en", "s0", 700, None, None), (7, text(7), "en", "s1", 700, "x", 1.0), (101, "", "en", "s1", 0, "x", 1.0),
             (102, None, None, None, None, "x", 1.0), (None, text(200), "de", None, 700, "x", 1.0), (103, "too short", "en", "s2", 9, "x", 1.0),
             (104, text(300, 60) + " " + " ".join(f"question{i}" for i in range(40)), "en", "s2", 900, "x", 1.0)]
    # Further columns have names that the stages use themselves.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string, position double").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(f"question{i}" for i in range(40)))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{len(seen)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(seen)}")
        seen[name] = sorted(r.doc_id for r in docs.where("doc_id IS NOT NULL").collect())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "component_id", "position"]
    assert not {101, 102, 103} & {*seen["quality rules"]} and {5, 100, 104} <= {*seen["quality rules"]}
    assert seen["quality rules"].count(7) == 2 and seen["near duplicates"].count(7) == 1
    assert 5 in seen["near duplicates"] and 100 not in seen["near duplicates"]
    assert 104 in seen["near duplicates"] and 104 not in seen["benchmark decontamination"]
    assert seen["secret scan"] == seen["benchmark decontamination"]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect() if r.doc_id is not None} <= {*seen["secret scan"]}
    assert mixed.count() > 0
