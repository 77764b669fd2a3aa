"""Learned operators: held-out accuracy, slopes against differences, and rules."""

import numpy as np
import pytest

from lakeferry.llm import language, licenses, quality, urls


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_slopes_equal_differences():
    network = language.Network(["a", "b"])
    codes, truth = np.random.default_rng(0).integers(1, 255, (7, 5)), np.array([0, 1, 1, 0, 1])
    _, slopes = network.gradients(codes, truth)
    for name, weights in network.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        before, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = before + step
            losses.append(network.gradients(codes, truth)[0])
        weights[at] = before
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)


def test_languages_of_held_out_documents(spark, docs):
    network = language.train_network(docs)
    labelled = language.identify(docs.where(language.held_out(docs.doc_id)), network).collect()
    known = [r for r in labelled if r["lang"] and r["text"]]
    assert np.mean([r["lang"] == r["lang_pred"] for r in known]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the and of that with " * 9000,)], "text string")
    assert [r["lang_pred"] for r in language.identify(odd, network).collect()] == ["und", "und", "und", "en"]


def test_good_documents_are_drawn(spark, sf001, docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    drawn = quality.resample(docs, quality.fit(docs, labels.where("quality = 1")))
    share = {r["quality"]: r["kept"] for r in drawn.join(labels, "doc_id").selectExpr("quality", "cast(kept as int) as kept").groupBy("quality").avg("kept").toDF("quality", "kept").collect()}
    assert share[1] > 0.97 and share[0] < 0.3
    assert quality.resample(docs, np.zeros(quality.BUCKETS, np.float32), size=100).where("kept").count() >= 100


def test_rules_decide_before_the_models(spark):
    # Made-up addresses.
    rows = [(1, "http://A.Example.com/en/x?q"), (2, "https://www.example.com/en/"), (3, None), (4, "no scheme"), (5, "x://net/fr/a#b"), (6, "http://q.com"), (7, "http://notexample.com/en/")]
    found = {r["page_id"]: tuple(r)[1:5] for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert found[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[2][2:] == ("www.example.com/en/", "allow") and found[5] == ("net", "/fr/a", "net/fr/", "block")
    assert found[3][:3] == found[4][:3] == ("", "", None) and found[6][:3] == ("q.com", "", None)
    assert found[7][2:] == ("com/", "allow")


def test_models_tell_many_different_urls_apart(spark):
    # Made-up addresses: each side has words of its own, and no rule decides the last host.
    rng = np.random.default_rng(0)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (20_000, 7))])
    sides = {"a.com": words[:10_000], "b.com": words[10_000:]}
    rows = [(f"x://{host if i % 10 else 'c.com'}/{'/'.join(path)}", host) for host, own in sides.items() for i, path in enumerate(rng.choice(own, (20_000, 3)))]
    rules = [urls.Rule("allow", "a.com", "/"), urls.Rule("block", "b.com", "/")]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(rows)], "page_id long, url string")
    found = urls.judge(pages, rules).where("rule is null").collect()
    right = [(r["verdict"] == "allow") == (rows[r["page_id"]][1] == "a.com") for r in found]
    assert len(right) == 4_000 and np.mean(right) > 0.95


def test_licences(spark):
    texts = [None, "", "Released under the MIT License. Under the MIT license!", "SPDX-License-Identifier: LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 3", "CC BY-NC 4.0", "commit license"]
    rows = licenses.scan_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["", "", "mit", "lgpl-2.1", "lgpl-3", "cc-by-nc", ""]
    assert (rows[2]["n_words"], rows[2]["n_base"], rows[2]["first_word"], rows[2]["last_word"]) == (9, 2, 1, 5)
    assert len(licenses.rules()) > 200


def test_no_licence_name_is_filtered_out():
    names = {name: label for label, name in (line.split("; ") for line in licenses.NAMES.strip().splitlines())}
    for name in names:
        for example in licenses.alternatives(name):
            example = example.replace("the \t you", "the heck you").replace("\t", "")
            for text in (f"it is released under {example}", f"the {example} license", f"spdx license identifier {example}"):
                place = lambda at, text=text: text.count(" ", 0, at)
                found = [licenses.Span(r.label, place(m.start()), place(m.end()) + 1, r.score) for r in licenses.rules() for m in r.pattern.finditer(text)]
                assert found and licenses.scan(text.encode())[1] == licenses.resolve(found), text


def test_licences_are_known_by_their_own_words():
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that: 1. ... "
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files": "mit",
        bsd: "bsd",
        bsd + "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY": "bsd-2-clause",
        bsd + "provided with the distribution. 3. Neither the name of": "bsd-3-clause",
        bsd + "3. All advertising materials mentioning features. 4. Neither the name of": "bsd-4-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "Licensed under the X11 License": "mit",
        "distributed under simplified BSD": "bsd-2-clause",
    }
    assert {text: [s.label for s in licenses.scan(text.lower().encode())[1]] for text in texts} == {text: [label] for text, label in texts.items()}


def test_rare_languages_are_learned(spark):
    # Made-up texts: the second language has 5 rows of 2,005.
    rows = [(i, f"the and of {i}", "en") for i in range(2_000)] + [(i, f"что это такое {i}", "ru") for i in range(2_000, 2_005)]
    network = language.train_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents=20)
    assert network.languages == ["en", "ru"]
    assert network.predict(["это что".encode()]).argmax() == 1


def test_models_read_whole_urls(spark):
    # Made-up addresses.
    rows = [(i, f"x://{host}/{i}?{word}") for i, (host, word) in enumerate([("a.com", "good"), ("b.com", "bad")] * 50)] + [(100, "c.org/?good"), (101, "c.org/?bad")]
    rules = [urls.Rule("allow", "a.com", "/"), urls.Rule("block", "b.com", "/")]
    found = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found[100]["host"] == "" and found[100]["difference"] > found[101]["difference"]


def test_url_models_are_never_sent_whole_to_every_task(spark, capsys):
    rows = [(i, f"x://{'ab'[i % 2]}.com/{i}", i % 2, 1 - i % 2) for i in range(20)]
    urls.score(spark.createDataFrame(rows, "row long, text string, allowed int, blocked int")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
