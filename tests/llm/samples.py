"""Helpers for building small test corpora. All texts are synthetic."""

import random

# Column names that the operators also use internally or in their output.
CONFLICTING_COLS = (
    "count row id hash key score start ids runs lines original doc pos col rank look repeated "
    "n_lines is_ambiguous lang_pred component_id item_id fingerprint codes _range"
).split()
CORPUS_SCHEMA = "doc_id long, text string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLS
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly".split(),
    "de": "sch ein ung keit ch ge ver ü tz lich au ß".split(),
    "fr": "é è eau ou oi que eux ment ç ier ai elle".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and ids, and int64 limits."""
    rng = random.Random(0)
    text = generate_text(rng, 60)
    long_text = "\n".join(generate_text(rng, 50) for _ in range(1000))
    return [
        (None, text),
        (None, None),
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, text),
        (9003, text),
        (9004, "a lesser text"),
        (9004, "the greater text"),
        (9004, None),
        (-(2**63), text),
        (2**63 - 1, text),
        (9005, long_text),
        (9006, "a new beginning\n" + long_text),
        (9007, "x" * 5000),
        (9008, "Ünïcödé İ 日本語。 🙂\u00a0\u2003 \x00 nul\u2028 <|endoftext|>"),
        (9009, "12 + 34 = 46!"),
    ]


def make_corpus_df(make_df, rows):
    """Build a DataFrame from `(doc_id, text)` rows, with extra columns to expose name collisions."""
    return make_df(
        CORPUS_SCHEMA, [(*row, *["other"] * len(CONFLICTING_COLS)) for row in rows]
    ).repartition(3)


def texts_by_doc_id(rows) -> dict[int, str]:
    """Map each non-null id to its greatest text, in id order, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
