"""Quality of documents judged line by line.

Each line is tested first: it must end like a sentence, must not be a menu, must not
consist of signs, and must not be a stock phrase of web pages or a copy of an earlier
line. Failing lines are removed, and a document that loses too much of its text that
way is rejected as a whole, as is one that is too short or repeats itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?…。！？:;]["'”’»)\]]*[\x20\x09-\x0D]*\z"""
MENU_SIGNS = r"(?:^|[\x20\x09-\x0D])(?:[|>»›·•/]|::|--)(?=[\x20\x09-\x0D]|\z)"
#: Stock phrases of web pages in English, German, French and Spanish, in lower case.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie", "javascript", "click here", "sign in", "log in", "subscribe to", "lorem ipsum",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "hier klicken", "tous droits réservés", "politique de confidentialité", "cliquez ici",
    "todos los derechos reservados", "política de privacidad", "haga clic",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. A line is a menu if it has fewer than `menu_gaps` spaces for each
    menu sign, and noise if it has fewer than `symbol_gaps` for each sign of `SYMBOLS`; a
    stock phrase only counts in lines of up to `boilerplate_words` words."""

    menu_gaps: int = 4
    symbol_gaps: int = 4
    boilerplate_words: int = 40
    least_words: int = 50
    most_repeated_percent: int = 50
    most_lost_percent: int = 50


def words(text: Column) -> Column:
    """The text's words, which are separated by spaces, tabs and line ends."""
    return F.array_remove(F.split(text, SPACES), "")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def window_hashes(words: str) -> Column:
    """A hash for each window of three words of the array column."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(*(F.get(F.col(words), i + j) for j in range(3))))


def sorted_windows(hashes: str) -> Column:
    """The hashes with their places, equal ones next to each other."""
    return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))


def repeated_words(words: str, windows: str) -> Column:
    """How many words lie in a window that comes twice or more, going by the sorted `windows`, two at least."""
    def hash_at(i: Column) -> Column:
        return F.get(F.col(windows), i)["hash"]

    def place(i: Column) -> Column:
        return F.get(F.col(windows), i)["place"]

    def same(i: Column) -> Column:
        return reduce(and_, [F.get(F.col(words), place(i) + j) == F.get(F.col(words), place(i - 1) + j) for j in range(3)])

    again = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), lambda i: (hash_at(i) == hash_at(i - 1)) & same(i))
    return F.size(F.array_distinct(F.flatten(F.transform(again, lambda i: F.array(*(place(k) + j for k in (i - 1, i) for j in range(3)))))))


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line reads like running text, stock phrases aside."""
    gaps = F.length(line) - F.length(without(line, SPACE))
    symbols = F.length(line) - F.length(without(line, SYMBOLS))
    return line.rlike(SENTENCE_END) & (F.greatest(symbols * rules.symbol_gaps, F.regexp_count(line, F.lit(MENU_SIGNS)) * rules.menu_gaps) <= gaps)


def is_boilerplate(line: Column, rules: LineRules) -> Column:
    """Whether a short line holds a stock phrase."""
    return (F.size(words(line)) <= rules.boilerplate_words) & F.lower(line).rlike("|".join(BOILERPLATE))


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: doc_id, the counts behind the rules, whether it is kept, and its cleaned text.

    Counts are over the whole text as it came: n_words; word_chars, the characters in
    words; n_symbols; n_dup_lines, lines with a word that copy an earlier line; and
    n_repeat_words, words in a window of three that the text holds twice or more.
    base_failed marks texts that are too short or repeat themselves. cleaned holds the
    lines that pass, each once. A null or empty text has no words and is not kept. Every
    row is judged alone, so repeated rows give repeated results, a long text takes
    memory in proportion to its length, and other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: without(x, SPACE) != "")
    good = F.filter("lines", lambda x: line_passes(x, rules))
    # A column that a lambda uses once is computed again for each element, so `phrases` stays outside.
    good = F.when(F.col("phrases"), F.filter(good, lambda x: ~is_boilerplate(x, rules))).otherwise(good)
    counted = (documents.select("doc_id", text.alias("text"))
               .select("doc_id", "text", words(F.col("text")).alias("words"), lines.alias("lines"), F.lower("text").alias("low"))
               .withColumn("phrases", reduce(or_, [F.col("low").contains(p) for p in BOILERPLATE]))
               .withColumn("hashes", F.when(F.size("words") > 3, window_hashes("words")))
               .withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), sorted_windows("hashes")))  # else no window comes twice
               # Generated columns, unlike computed ones, are not computed anew within a caller's filter.
               .select("doc_id", F.inline(F.array(F.struct(
                   F.size("words").cast("long").alias("n_words"), F.length(without(F.col("text"), SPACE)).cast("long").alias("word_chars"),
                   (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.when(F.col("windows").isNull(), 0).otherwise(repeated_words("words", "windows")).cast("long").alias("n_repeat_words"),
                   F.array_join(F.array_distinct(good), "\n").alias("cleaned"))))))
    failed = (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col("n_words"))
    left = F.length(without(F.col("cleaned"), SPACE))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * left >= (100 - rules.most_lost_percent) * F.col("word_chars")))
