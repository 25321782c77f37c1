"""Small synthetic test corpora, with text generated from random syllables."""

import random
import re

from pyspark.sql.functions import lit

from aforo.llm.tables import DOCUMENTS
from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion".split(),
    "de": "sch ein ung keit ver ge ch ü ä lich pf tz".split(),
    "fr": "eau eux ou oi é è ment que elle ier ç ai".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ж".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 !!",
    "Ünï\u00a0cödé 😀 漢字\x0bend\x1cjoined",
    "  padded  text\n\n",
]

# Names that collide with operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row score size hash key group position target lot block plan cut patterns verdict rule host lang_pred "
    "n_words ids turn place rank partition component text_hash carried_0 Copy_No a.b"
).split()


def generate_words(seed, count, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="en"):
    return " ".join(generate_words(seed, count, lang))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing fields may be omitted."""
    return make_df(spark, DOCUMENTS.schema, list(rows))


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
