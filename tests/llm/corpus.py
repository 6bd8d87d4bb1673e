"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ta to ro ra shi".split(),
    "bb": "sch ung ver keit ein ich lich ber ge ö ü tz".split(),
    "cc": "при вет сло во ни ка ст ра на ть ов ко".split(),
    "dd": "ka ki mu na ber ge ein lo le ye wo ba".split(),
}
# Output and intermediate column names used by the operators, plus two names that need quoting.
CLASHING_COLUMNS = (
    "key row kept score count stats chunks unique first fingerprint size hash ids draw queue "
    "matches bigrams rank passage item_id quality start a.b a`b"
).split()


def make_prose(seed, num_words, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def make_paragraphs(seed, num_lines, words_per_line=8):
    return [make_prose(f"{seed}/{line}", words_per_line) for line in range(num_lines)]


LONG_TEXT = "\n".join(make_paragraphs("long", 3000, 20))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "Two Words",
    "12345 678 !!!",
    "\t lead and trail \x0b\x0c\r\n",
    "no break and　wide \u0085 space\x1c\x1f   \n",
    "ÉCOLE École école İstanbul ǅ ß 日本語 😀👍🏽 é \x00 nul",
    "it's we're I'll they've 'r 'l ''ll x'd",
    "stop  <|endoftext|>\n\n<|endoftext|><|endoftext|> go <|endoftext",
    "END end END",
    "a" * 5000,
    "again and " * 300,
    "same line here\n" * 40,
]


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, duplicates, and null/repeated/extreme ids."""
    rows = [
        (n, text, "aa" if n % 3 else None, f"s{n % 2}")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (100, "\n".join(make_paragraphs("twice", 6)), "aa", None)
    return rows + [
        duplicate_row,
        duplicate_row,
        (101, make_prose(1, 40), "aa", "s0"),
        (101, make_prose(2, 40, "bb"), "bb", "s0"),
        (None, make_prose(3, 40), "aa", "s1"),
        (None, make_prose(4, 40, "bb"), "bb", "s1"),
        (None, None, None, None),
        (-(2**63), make_prose(5, 40), "aa", "s0"),
        (2**63 - 1, LONG_TEXT, "aa", "s2"),
    ]


def make_documents(spark, rows):
    """Create a ``(doc_id, text, lang, source)`` DataFrame. Missing trailing values are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table)


def with_clashing_columns(docs):
    escaped_names = (name.replace("`", "``") for name in CLASHING_COLUMNS)
    return docs.selectExpr("*", *(f"map('x', 1) AS `{name}`" for name in escaped_names))


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text):
    return words((text or "").encode().lower().decode())


def terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def ngrams(tokens, width):
    return [" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def shingles(tokens, width):
    return ngrams(tokens, min(width, len(tokens))) if tokens else []
