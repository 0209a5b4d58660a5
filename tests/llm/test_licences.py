"""Licence notices: whole texts, notices inside longer text, and a plain Python model of the comparison."""

import random
import re

from plantlake.llm import licence_texts as L
from plantlake.llm.licences import licence_notices, template_bigrams


def scan(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {i: {} for i in range(len(texts))}
    for r in licence_notices(docs, **options).collect():
        found[r["doc_id"]][r["licence"]] = r["dice"]
    return found


def test_whole_licences_name_themselves_alone(spark):
    whole = [(name, text) for name, text in L.TEMPLATES]
    got = scan(spark, ["Some code.\n# " + text.replace(". ", ".\n# ") + "\nimport this" for _, text in whole])
    assert {i: set(found) for i, found in got.items()} == {i: {name} for i, (name, _) in enumerate(whole)}
    assert all(max(found.values()) > 0.999 for found in got.values())


def test_notices_inside_other_text(spark):
    # invented documents around real notices
    texts = [
        "Copyright 2020 Jane Doe. Released under the MIT License.",
        "A long paragraph that goes on and is licensed under the Apache\nLicense, Version 2.0, as most of it is, and then goes on.",
        "Released under the MIT License. " * 40,
        "word " * 30000 + L.MIT_GRANT,
        L.gnu_header("program", "GNU General Public License", "3") + "\n\n" + L.ISC,
        "The licence of the library is a matter for the members of the board and the public.",
        "",
        None,
        "MIT",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    expected = [{"MIT"}, {"Apache-2.0"}, {"MIT"}, {"MIT"}, {"GPL-3.0", "ISC"}, set(), set(), set(), set(), {"GPL-3.0"}]
    assert [set(found) for found in scan(spark, texts).values()] == expected


def test_repeated_and_null_ids(spark):
    rows = [(None, "Licensed under CC BY 4.0."), (None, "Licensed under CC BY 4.0."), (1, "Released under the MIT License."), (1, "nothing"), (1, "Licensed under CC BY 4.0.")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, words int, hits string")
    assert {(r["doc_id"], r["licence"]) for r in licence_notices(docs).collect()} == {(None, "CC-BY-4.0"), (1, "MIT"), (1, "CC-BY-4.0")}
    assert licence_notices(docs.limit(0)).count() == 0


def test_scores_equal_a_plain_model(spark):
    """One template, altered at random: every run that starts and ends at a shared bigram within its length is tried."""
    rng = random.Random(5)
    template = "the cat sat on the mat and the dog sat on the cat by the door of the house"
    words = template.split()
    texts = []
    for _ in range(60):
        text = [w if rng.random() > 0.08 else rng.choice(["and", "the", "bird"]) for w in words]
        texts.append(" ".join(rng.choices(words, k=rng.randrange(9)) + text + rng.choices(words, k=rng.randrange(9))))
    grams = template_bigrams(template)

    def best(text):
        own = template_bigrams(text)
        top = 0.0
        for i, g in enumerate(own):
            if g in grams:
                run = own[i : i + len(grams)]
                while run[-1] not in grams:
                    run.pop()
                top = max(top, 2 * len(set(run) & set(grams)) / (len(set(run)) + len(set(grams))))
        return top

    got = scan(spark, texts, templates=[("cat", template)])
    expected = {i: round(score, 9) for i, text in enumerate(texts) if (score := best(text)) >= 0.8}
    assert {i: round(found["cat"], 9) for i, found in got.items() if found} == expected
    assert 5 < len(expected) < 60 and all(re.fullmatch(r"[a-z ]+", t) for t in texts)
