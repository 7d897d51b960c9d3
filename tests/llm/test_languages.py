from __future__ import annotations

import random

from fleetlens.llm import languages

# Common words of each language, from which the tests make texts.
WORDS = {
    "en": "the of and to in that with which there would have from they were this house water",
    "de": "der die und nicht mit auch werden haben einer schon zwischen über haus wasser",
    "fr": "le des que pour dans une avec sont mais leur être maison l'eau beaucoup où",
    "es": "el los que para una con pero sus muy también está casa agua mucho donde",
}


def texts(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        lang = list(WORDS)[i % 4]
        yield lang, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.choice([12, 60])))


def test_held_out_texts_get_their_language(documents):
    train = [(i, t, lang, None) for i, (lang, t) in enumerate(texts(1, 200))]
    odd = [(900, "no label", None, None), (901, None, "en", None), (902, "123 !!", "fr", None)]
    model = languages.train_languages(documents(train + odd))
    assert set(model.languages) == {"germanic", "romance"}
    held = list(texts(2, 200))
    got = {r["doc_id"]: r for r in languages.identify_languages(
        documents([(i, t.upper() if i % 5 == 0 else t, "xx", None) for i, (_, t) in enumerate(held)]), model).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, (lang, _) in enumerate(held)) >= 196
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_texts_without_letters_are_undetermined(documents):
    model = languages.train_languages(documents([(1, "only one language here", "en", None)]))
    rows = [(1, None, None, None), (2, "", None, None), (3, "12 :-) 🙂", None, None), (4, "words " * 50_000, None, None)]
    got = {r["doc_id"]: tuple(r)[1:] for r in languages.identify_languages(documents(rows), model).collect()}
    assert got == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("en", 1.0)}


def test_nothing_to_learn_from(documents):
    model = languages.train_languages(documents([(1, "words", None, None)]))
    assert languages.identify_languages(documents([(1, "words", None, None)]), model).first()["lang_pred"] == "und"
    assert languages.identify_languages(documents([]), model).count() == 0


def test_copies_of_one_text_do_not_crowd_out_a_language(documents):
    """Nearly all German rows are copies of one text; more English texts than the sample takes."""
    some = [(lang, t) for lang, t in texts(3, 400) if lang in ("en", "de")]
    copies = [("de", "der die und nicht " * 5)] * 3000
    rows = [(i, t, lang, None) for i, (lang, t) in enumerate(some + copies)]
    model = languages.train_languages(documents(rows), rows_per_language=50)
    held = [(i, t, lang, None) for i, (lang, t) in enumerate(texts(4, 200)) if lang in ("en", "de")]
    got = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(documents(held), model).collect()}
    assert sum(got[i] == lang for i, _, lang, _ in held) >= 0.97 * len(held)
