"""Results on input that would be slow or large if done plainly, compared with plain versions."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import decontaminate, language_id, url_filter

# Made-up list and URLs: words of listed pages hint at the verdict of others.
ENTRIES = [("block", "bad.example", "/"), ("allow", "good.example", "/")]


def test_mined_verdicts_equal_all_token_combinations(spark):
    draw = random.Random(3)
    words = ["casino", "bonus", "news", "sport", "win", "today"]
    paths = ["/".join(["", *draw.sample(words, draw.randint(0, 4))]) for _ in range(60)]
    hosts = ["bad.example" if "casino" in p or draw.random() < 0.2 else "good.example" for p in paths]
    urls = [f"http://{h}{p or '/'}" for h, p in zip(hosts, paths, strict=True)]
    urls += ["http://other.test" + "/".join(["", *draw.sample(words, draw.randint(0, 4))]) for _ in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    tokens = pages.select("page_id", url_filter.url_tokens(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))).alias("t"))
    sets = {r["page_id"]: frozenset(r["t"]) for r in tokens.collect()}
    listed = {i: "block" if "bad." in u else "allow" for i, u in enumerate(urls) if "other.test" not in u and u.count("/") > 2}

    def best(found):
        rules = []
        for size in range(1, len(found) + 1):
            for part in map(frozenset, combinations(found, size)):
                verdicts = [v for i, v in listed.items() if part <= sets[i]]
                for verdict in set(verdicts):
                    count = verdicts.count(verdict)
                    if count / len(verdicts) >= 0.8:
                        rules.append((count / len(verdicts), count, verdict))
        return max(rules)[2] if rules else "allow"

    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, ENTRIES).collect()}
    for i in range(len(urls)):
        assert got[i]["verdict"] == (listed.get(i) or best(sets[i])), urls[i]


def test_words_that_always_occur_together_give_few_rules(spark):
    path = "/".join(f"word{chr(97 + i)}" for i in range(20))
    urls = [f"http://bad.example/{path}/{i}" for i in range(50)] + ["http://other.test/wordc/wordq", "http://other.test/else"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["verdict"], r["by"]) for r in url_filter.filter_urls(pages, ENTRIES).collect()}
    assert got[50] == ("block", "mined") and got[51] == ("allow", "default")


def plain_alignment(item, region):
    """Fewest edits, then latest start, then first end, from the whole matrix."""
    row = [(0, -j) for j in range(len(region) + 1)]
    for a in item:
        new = [(row[0][0] + 1, row[0][1])]
        for j, b in enumerate(region, 1):
            steps = (row[j - 1][0] + (a != b), row[j - 1][1]), (row[j][0] + 1, row[j][1]), (new[-1][0] + 1, new[-1][1])
            new.append(min(steps))
        row = new
    edits, start = min(row)
    return -start, row.index((edits, start)), edits


def test_alignment_equals_the_whole_matrix():
    draw = random.Random(5)
    for _ in range(400):
        item = draw.choices("abcd", k=draw.randint(3, 40))
        copy = [c for c in item if draw.random() > 0.1]
        copy = [draw.choice("abcd") if draw.random() < 0.1 else c for c in copy]
        region = draw.choices("abcd", k=draw.randint(0, 15)) + copy + draw.choices("abcd", k=draw.randint(0, 15))
        codes = [np.array([ord(c) for c in x], np.uint32) for x in (item, region)]
        start, end, edits = plain_alignment(item, region)
        for budget in (0, 3, 12):
            got = decontaminate.align(*codes, budget)
            if edits == 0:  # any exact place will do
                assert got[2] == 0 and region[got[0] : got[1]] == item
            else:
                assert got == ((start, end, edits) if edits <= budget else (0, 0, budget + 1))


def test_bundles_of_many_letters_equal_a_plain_sum():
    draw = random.Random(6)
    text = "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(2 * language_id.BLOCK + 100))
    texts = [text, "short text", ""]
    got = language_id.bundle(texts)
    for text, vector in zip(texts, got, strict=True):
        want = np.zeros(language_id.WIDTH)
        letters = {c: language_id.letter_vectors(np.array([c]))[0] for c in {32, *map(ord, text)}}
        for gram in language_id.trigrams(text).tolist():
            a, b, c = (letters[gram >> shift & 0x1FFFFF] for shift in (42, 21, 0))
            want += np.roll(a, 2) * np.roll(b, 1) * c
        assert np.array_equal(vector, want)
