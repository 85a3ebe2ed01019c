import re
from collections import Counter

from journey_attribution.llm import quality_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_and_outliers(spark, documents, prose):
    texts = [prose(100 + k, k) + "\n" + prose(20, 500 + k) for k in range(80)]
    texts += [" ".join(w + "***" for w in prose(100, 1).split()), prose(10, 3), prose(9, 1) * 1 + " " + prose(60, 2) + " " + prose(60, 2),
              None, "", " \t\n\x0b\x0c\r", "a b é\x0b日本", "a b a b a b a", "x\nx\n\nx \n x\n", "a a a a", prose(30_000, 7)]
    found = {r.doc_id: r for r in quality_rules.judged_documents(documents(texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r = found[k]
        n = counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, k
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)
    assert all(found[k].kept for k in range(80))
    assert not found[80].kept and not found[80].base_failed


def test_missing_groups_repeated_rows_and_empty_table(spark, prose):
    schema = "doc_id long, text string, lang string, source string, kept string, distance string"
    rows = [(1, prose(60, k), None, None, "clash", None) for k in range(3)] + [(None, prose(60, 9), "en", None, None, None)]
    found = quality_rules.judged_documents(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and all(r.kept for r in found)
    assert quality_rules.judged_documents(spark.createDataFrame([], schema)).count() == 0
