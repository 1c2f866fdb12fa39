import random
import re

import regex

from saleslake.llm.license_scan import LICENCE_NAMES, NoticeSearch, NOTICES, licences
from tests.llm.corpora import documents, odd_texts, rows_by_id, sentence
from tests.llm.test_decontamination import plain_words


def found(text):
    return [(n["label"], n["word"], n["edits"]) for n in NoticeSearch(NOTICES).find([w.encode() for w in plain_words(text)])]


def test_edits_within_and_beyond_the_limit():
    assert found("under the MIT Licence. ") == [("mit", 2, 1)]
    assert found("under the MTI Lisence") == []
    assert found("Permission is herby granted, free of charg") == [("mit", 0, 2)]
    assert found("ermission is herby granted, free off chargee") == []
    assert found("mit license mit license") == [("mit", 0, 0), ("mit", 2, 0)]
    assert found("summit license") == []


def plain_base(text):
    words = plain_words(text)
    return sorted((i, n.label) for n in LICENCE_NAMES for size in [len(n.phrase.split())]
                  for i in range(len(words)) if words[i:i + size] == n.phrase.split())


def check(texts, rows):
    for i, row in rows.items():
        base = plain_base(texts[i])
        labels = ",".join(sorted({label for _, label in base}))
        places = [place for place, _ in base]
        assert (row.n_words, row.n_base, row.base_labels) == (len(plain_words(texts[i])), len(base), labels)
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert set(filter(None, labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_odd_documents(spark):
    texts = odd_texts() + ["MIT-License, mit  LICENSE; GNU General Public License mit license", "Apache Licence",
                           sentence(8, 4000) + " apache license " + sentence(9, 4000) + " general\npublic\nlicense"]
    rows = rows_by_id(licences(documents(spark, texts)))
    check(texts, rows)
    assert (rows[12].base_labels, rows[12].labels) == ("", "apache")
    assert licences(documents(spark, texts).limit(0)).count() == 0


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import licence_labels
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert any(re.search("(?i)license", text or "") for text in texts.values())
    check(texts, rows_by_id(licence_labels(spark, sf001)))


def test_seeds_lose_no_fuzzy_notice():
    """Against matching every notice at every place of made-up texts with altered notices."""
    draw, labels = random.Random(6), 0
    plain = [(n, regex.compile(f" (?:{regex.escape(n.phrase)}){{e<={n.edits}}} ")) for n in NOTICES]
    for _ in range(300):
        phrase = list(draw.choice(NOTICES).phrase)
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(phrase))
            phrase[at:at + draw.randint(0, 1)] = draw.choice(["", "x", " ", "e"])
        words = f"{sentence(draw.randrange(999), 8)} {''.join(phrase)} {sentence(draw.randrange(999), 8)}".split()
        text = f" {' '.join(words)} "
        wanted = {n.label for n, match in plain if match.search(text)}
        assert {n["label"] for n in NoticeSearch(NOTICES).find([w.encode() for w in words])} == wanted
        labels += len(wanted)
    assert labels > 100


def test_words_of_many_notices():
    words = [w.encode() for w in ("x mit license é " * 3000).split()]
    assert [n["word"] for n in NoticeSearch(LICENCE_NAMES).find(words)] == list(range(1, 12_000, 4))
