import random

from journey_attribution.llm import line_dedup


def test_later_runs_of_lines_go(documents, prose):
    a, b, c = prose(30, 1), prose(12, 2), prose(12, 3)
    texts = ["x\n" + a, "own\n" + a.upper() + "  \nmore", b + "\n" + c, "first\n" + b + "\n\n" + c + "\nlast", b + "\nalone",
             a + "\n" + prose(25, 4) + "\n" + a, None, "", "\n\n"]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(texts), min_run_words=20).collect()}
    assert len(found) == len(texts)
    assert found[0].text == texts[0] and found[2].text == texts[2]
    assert found[1].text == "own\n\nmore"
    assert found[3].text == "first\n\nlast"
    assert found[4].text == texts[4]  # one short line is no passage
    assert found[5].text == "\n" + prose(25, 4) + "\n"
    assert [found[k].text for k in (6, 7, 8)] == [None, "", "\n\n"]
    for k, r in found.items():
        assert r.n_removed == len(texts[k] or "") - len(r.text or "") == sum(s.length for s in r.removed)


def test_every_later_copy_goes_however_short(documents):
    texts = ["Hello\nown words", "hello\nmore\nHello", "more", "end\nown  words\nHELLO\nend"]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert found == {0: texts[0], 1: "\nmore\n", 2: "", 3: "end\n"}


def test_paragraphs_ids_and_empty_table(documents, prose):
    a = prose(15, 1) + "\n" + prose(15, 2)
    rows = [(1, a), (2, "own words\n \n" + a), (None, a), (1, a)]
    found = line_dedup.without_repeated_lines(documents(rows), unit="paragraph").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, a), (1, a), (1, a), (2, "own words\n \n")]
    assert line_dedup.without_repeated_lines(documents([])).count() == 0


def test_equals_a_plain_search(documents, prose):
    rng = random.Random(5)
    pool = [prose(rng.randint(0, 4), k) for k in range(60)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(80)]
    seen, want = set(), {}
    for doc_id, text in enumerate(texts):
        gone = []
        for line in text.split("\n"):
            gone.append(line in seen if line else None)
            seen.add(line)
        want[doc_id] = [line for line, repeated in zip(text.split("\n"), gone) if line and not repeated]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert {k: [line for line in r.text.split("\n") if line] for k, r in found.items()} == want
    for k, r in found.items():
        left, end = "", 0
        for span in r.removed:
            left, end = left + texts[k][end:span.start], span.start + span.length
        assert r.text == left + texts[k][end:]


def test_rows_with_one_id_and_different_texts(documents):
    rows = [(1, "shared line\nfirst own"), (2, "x\nshared line\ny"), (2, "a longer start\nshared line")]
    found = sorted(r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect())
    assert found == ["a longer start\n", "shared line\nfirst own", "x\n\ny"]


def test_a_text_of_many_lines(documents):
    lines = [f"line {k // 2 if k % 4 else k}" for k in range(200_000)]
    found = line_dedup.without_repeated_lines(documents(["\n".join(lines)])).first()
    assert [line for line in found.text.split("\n") if line] == list(dict.fromkeys(lines))


def test_passages_that_begin_inside_a_line(documents, prose):
    a, b, c = (prose(12, k) + "." for k in (1, 2, 3))
    texts = [f"Own start. {a} {b}\n{c} Own end.", f"Another line. {a} {b}\n{c} And more.", f"Just one. {a} It stays."]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert [found[k].text for k in range(3)] == [texts[0], "Another line.  And more.", texts[2]]
    assert found[1].n_removed == len(f"{a} {b}\n{c}") == sum(s.length for s in found[1].removed)


def test_lines_and_passages_that_overlap(documents, prose):
    a, b = prose(12, 1) + ".", prose(12, 2) + "."
    texts = [f"{a}\n{b} Own end.", f"Start. {b}", f"x\n{a}\n{b} More."]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert found[2].text == "x\n More."
    assert [(s.start, s.length) for s in found[2].removed] == [(2, len(a) + 1 + len(b))]


def test_short_sentences_that_recur_in_another_order_stay(documents):
    words = [f"word{k}!!" for k in range(40)]
    texts = [" ".join(words), " ".join(words[::-1]), "Start. " + " ".join(words[5:35])]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "Start. "}
