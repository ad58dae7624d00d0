"""Quality rules that clean a text line by line before judging it.

Each line is judged on its own: it must read as prose, not as navigation,
boilerplate or noise. Lines that fail are removed, and a document is rejected
when too little of its text is left, or when its word statistics are poor.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.expressions import let

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "[#*$%&|<>]"

#: Beginnings of site furniture and legal notices, by language.
FURNITURE = {
    "en": r"all rights reserved|copyright\b|licensed under|released under|this work is licensed|terms of (use|service)|privacy policy"
    r"|cookies?\b.*\b(policy|settings|accept)|we use cookies|sign (in|up)\b|log in\b|subscribe\b|read more|share (this|on)\b|click here|back to top|skip to",
    "de": r"alle rechte vorbehalten|urheberrecht|datenschutz(erklärung|hinweise)?\b|impressum\b|nutzungsbedingungen|wir verwenden cookies|anmelden\b|weiterlesen|mehr lesen|nach oben",
    "es": r"todos los derechos reservados|términos de uso|política de (privacidad|cookies)|utilizamos cookies|iniciar sesión|suscríbete|leer más|seguir leyendo|volver arriba",
    "fr": r"tous droits réservés|mentions légales|conditions d.utilisation|politique de confidentialité|nous utilisons des cookies|se connecter|s.abonner|lire la suite|haut de page",
}

#: Lines that begin so are no prose.
BOILERPLATE_STARTS = r"(?iu)^\W*(\(c\)|©|" + "|".join(FURNITURE.values()) + ")"

#: Lines that end so point to another page.
BOILERPLATE_ENDS = r"(?iu)(read more|continue reading|weiterlesen|mehr lesen|leer más|seguir leyendo|lire la suite)\W*$"

#: Ends of sentences, also in Chinese, Hindi, Urdu and Arabic, and what may follow them.
_SENTENCE_ENDS = ".!?…:;。！？।۔؟"
_CLOSING = ")\"'»”’]"


def _words(text: Column) -> Column:
    """Words of a text between ASCII white space; one empty word for a text without any."""
    return F.split(F.btrim(text, F.lit(_SPACE)), r"[\x20\x09-\x0D]+")


def _covered(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of the window at each word."""

    def measure(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(placed, repeated))

    def repeated(sorted_hashes: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.get(sorted_hashes, i - 1)["h"].eqNullSafe(x["h"]) | F.get(sorted_hashes, i + 1)["h"].eqNullSafe(x["h"])

        places = F.sort_array(F.transform(F.filter(sorted_hashes, twin), lambda x: x["i"]))
        return let(places, covered)

    def covered(places: Column) -> Column:
        # A window covers three words, or as many as there are before the next one starts.
        new = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return let(hashes, measure)


def word_counts(text: Column) -> Column:
    """Struct of ``words``, their ``characters`` and ``repeated``.

    ``repeated`` counts the words that lie in a three-word window found twice
    or more in the text. Windows are compared by 64-bit hashes.
    """

    def count(words: Column) -> Column:
        # Null from the last word but one on, where no window starts.
        hashes = F.transform(words, lambda w, i: F.when(i < F.size(words) - 2, F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
        none = F.get(words, 0) == ""
        repeated = F.when(F.size(words) < 4, 0).otherwise(_covered(F.slice(hashes, 1, F.size(words) - 2)))
        return F.struct(F.when(none, 0).otherwise(F.size(words)).alias("words"), F.length(F.array_join(words, "")).alias("characters"), repeated.alias("repeated"))

    return let(_words(text), count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def is_prose(line: Column) -> Column:
    """Whether a line passes every line rule; blank lines do."""

    def judge(body: Column) -> Column:
        ends_well = F.right(F.rtrim(body, F.lit(_CLOSING)), F.lit(1)).isin(*_SENTENCE_ENDS)
        # Prose that breaks off, or ends in a name or number, still has whole sentences.
        sentences = F.regexp_count(body, F.lit(r"[.!?] ")) >= 2
        noisy = 20 * F.regexp_count(body, F.lit(_SYMBOLS)) > F.length(body)
        shouting = F.regexp_count(body, F.lit("!!")) >= 3
        furniture = body.rlike(BOILERPLATE_STARTS) | body.rlike(BOILERPLATE_ENDS)
        return (body == "") | ((ends_well | sentences) & ~noisy & ~shouting & ~furniture)

    return let(F.btrim(line, F.lit(_SPACE)), judge)


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail a line rule."""
    return F.array_join(F.filter(F.split(text, "\n"), is_prose), "\n")


def judge_quality(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, max_repeated: float = 0.5, min_left: float = 0.5) -> DataFrame:
    """Word statistics, the cleaned text and the verdict for each document.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with
    over ``max_repeated`` of them in repeated three-word windows. ``kept`` also
    asks that the cleaned text is at least ``min_left`` times as long as the words were.
    Null texts count as empty; columns other than ``key`` are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    counted = documents.select(
        F.col(key).alias(key),
        word_counts(body).alias("counts"),
        F.regexp_count(body, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(body).cast("long").alias("n_dup_lines"),
        clean_lines(body).alias("clean_text"),
    ).select(
        key,
        F.col("counts.words").cast("long").alias("n_words"),
        F.col("counts.characters").cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        F.col("counts.repeated").cast("long").alias("n_repeat_words"),
        "clean_text",
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.length("clean_text") >= min_left * F.col("word_chars")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left)
