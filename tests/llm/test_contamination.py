"""Benchmark search against edit distances computed plainly."""

import random
import re
import time

from eventrecon.llm.contamination import find_leaks

RATE = 0.08


def normal(text):
    text = re.sub(r"[ \t-\r]+", " ", text or "").encode()
    text = bytes(b + 32 if 65 <= b <= 90 else b for b in text)
    return re.sub(rb"(.)\1{3,}", rb"\1\1\1", text, flags=re.S)


def distance(passage, text):
    """The fewest edits between the passage and any part of the text."""
    costs = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        above, costs[0] = costs[0], i
        for j, other in enumerate(text, 1):
            above, costs[j] = costs[j], min(above + (letter != other), costs[j] + 1, costs[j - 1] + 1)
    return min(costs)


def plain(text, items):
    text, found = normal(text), {}
    for i, passage in items:
        passage = normal((passage or "").strip())
        if len(passage) >= 40:
            different = len({passage[j:j + 8] for j in range(len(passage) - 7)})
            edits = distance(passage, text)
            if edits <= min(int(RATE * len(passage)), (different - 1) // 8):
                found[i] = edits
        elif passage:
            for m in re.finditer(rb"(?=(" + re.escape(passage) + rb"))", text):
                around = [text[k:k + 2].decode("latin-1") for k in (m.start() - 1, m.start() + len(passage) - 1) if k >= 0]
                if not any(len(x) == 2 and all(c.isalnum() or ord(c) > 127 for c in x) for x in around):
                    found[i] = 0
    return found


def edited(choose, text, edits):
    for _ in range(edits):
        at = choose.randrange(len(text))
        text = text[:at] + choose.choice(["", "x", text[at] + "é"]) + text[at + 1:]
    return text


def test_found_passages_equal_plain_edit_distances(spark):
    choose = random.Random(11)
    words = ["def", "return", "x", "=", "é", "Sum", "of", "the", "list", "(a)", "--------", "\n        ", "\t\t", "0", "ab" * 6]
    items = [(i, " ".join(choose.choices(words, k=choose.randint(1, 30)))) for i in range(60)]
    items += [(60, None), (61, ""), (62, " \n "), (63, "ab" * 40), (64, "-" * 90), (65, "Yes"), (66, items[0][1])]
    texts = [None, "", "yes, no", "eyes yesterday", "ab" * 60, "=" * 500]
    for _ in range(30):
        parts = [" ".join(choose.choices(words, k=choose.randint(0, 12)))]
        for _ in range(choose.randint(0, 2)):
            passage = choose.choice(items[:60])[1]
            parts += [edited(choose, passage, choose.randint(0, 4) if len(passage) > 60 else 0), choose.choice([" ", "\n    ", "q"])]
        texts.append("".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), RATE).collect()
    got = {r.doc_id: {x.item_id: x.edits for x in r.leaks} for r in found}
    assert got == {i: plain(text, items) for i, text in enumerate(texts)}
    assert sum(edits > 0 for leaks in got.values() for edits in leaks.values()) > 10
    for r in found:
        for x in r.leaks:
            if x.edits == 0:
                assert normal(texts[r.doc_id][x.start:x.end]).strip() == normal(items[x.item_id][1].strip())


def test_indented_code_takes_seconds(spark):
    """A megabyte of made-up source code against passages that are indented alike."""
    choose = random.Random(4)
    names = ["".join(choose.choices("abcdefghijklmnopqrstuvwxyz_", k=choose.randint(3, 12))) for _ in range(2_000)]
    forms = ["if {} == {}:", "return {}({})", "{} = {}[0]", "for {} in {}:", "# ---------------- {} {}", "self.{} = {}"]
    lines = [" " * 4 * choose.randint(1, 6) + choose.choice(forms).format(*choose.choices(names, k=2)) for _ in range(30_000)]
    items = [(i, "\n".join(choose.sample(lines, 5))) for i in range(50)] + [(50, "\n".join(lines[500:506]))]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    begin = time.monotonic()
    leaks = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).first().leaks
    assert time.monotonic() - begin < 60
    assert [x.edits for x in leaks if x.item_id == 50] == [0]
