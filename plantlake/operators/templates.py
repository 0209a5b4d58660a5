"""Message templates learnt from log messages: fixed words, and fields for what varies.

Words of one template occur together, while a value (an axis, a user, a state)
occurs with the words of many.  So every message is filed under the word that
implies most of its other words; within such a group, words that nearly all
messages share are fixed, and the text between them becomes fields.  Counting
words takes no example of a template and no list of known messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# stands for a field in a template; in a message the same character is taken as varying text
FIELD = "\u0001"
NOT_WORD = r"[^\p{L}\p{N}_]+"
TOKENS = r"([\p{L}\p{N}_]+|[^\p{L}\p{N}_]+)"
LETTERS = r"\p{L}{3}"


def word_runs(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(text, NOT_WORD), ""))


def candidate_words(text: Column) -> Column:
    """Sorted words that may be fixed: without digits, or with digits where a text has no other word of three letters."""
    runs = word_runs(text)
    plain = F.filter(runs, lambda w: w.rlike(r"^\p{L}+$"))
    mixed = F.filter(runs, lambda w: w.rlike(LETTERS))
    return F.array_sort(F.when(F.exists(plain, lambda w: w.rlike(LETTERS)), plain).otherwise(mixed))


def implied_words(sets: DataFrame, confidence: float, doubt: int) -> DataFrame:
    """(word, seen, implied): how many messages hold a word, and the words that nearly all of these hold too.

    ``doubt`` messages without a common word are assumed besides those seen, so a
    rare word implies nothing.  Only words frequent enough to imply are paired.
    """
    seen = sets.select(F.explode("words").alias("word"), "n").groupBy("word").agg(F.sum("n").alias("seen")).checkpoint()
    frequent = seen.filter(F.col("seen") >= confidence * (F.col("seen") + doubt))
    known = sets.select("words", "n", F.explode("words").alias("word")).join(frequent, "word")
    kept = known.groupBy("words", "n").agg(F.collect_list(F.struct("word", "seen")).alias("kept"))
    pairs = kept.select("n", "kept", F.explode("kept").alias("a")).select("n", "a", F.explode("kept.word").alias("other"))
    together = pairs.groupBy("a", "other").agg(F.sum("n").alias("both")).filter(F.col("both") >= confidence * (F.col("a.seen") + doubt))
    implied = together.groupBy(F.col("a.word").alias("word")).agg(F.array_sort(F.collect_list("other")).alias("implied"))
    return seen.join(implied, "word", "left")


def fixed_words(messages: DataFrame, confidence: float, doubt: int, share: float) -> DataFrame:
    """(words, fixed): which words of each word set belong to its template; none without a word of three letters."""
    sets = messages.groupBy("words").agg(F.sum("n").alias("n")).checkpoint()
    implied = implied_words(sets, confidence, doubt)
    options = sets.select("words", "n", F.explode("words").alias("word")).filter(F.col("word").rlike(LETTERS)).join(implied, "word")
    implies = F.size(F.array_intersect(F.coalesce("implied", F.array().cast("array<string>")), "words"))
    option = F.struct("seen", "word", implies.alias("implies"), F.coalesce("implied", F.array("word")).alias("group"))
    best = options.groupBy("words", "n").agg(F.collect_list(option).alias("options"), F.max(implies).alias("most"))
    # a value implies all fixed words and itself, one more than they do: the most frequent word of both kinds is fixed
    best = best.withColumn("best", F.array_max(F.filter("options", lambda o: o["implies"] >= F.col("most") - 1)))
    filed = best.select("words", "n", F.col("best.word").alias("anchor"), F.col("best.group").alias("group")).checkpoint()
    size = filed.groupBy("group").agg(F.sum("n").alias("size"))
    held = filed.select("group", "n", F.explode("words").alias("word")).groupBy("group", "word").agg(F.sum("n").alias("held"))
    common = held.join(size, "group").filter(F.col("held") >= share * F.col("size")).groupBy("group").agg(F.collect_list("word").alias("common"))
    found = filed.join(common, "group", "left")
    return found.select("words", F.array_union(F.array("anchor"), F.coalesce("common", F.array("anchor"))).alias("fixed"))


def skeleton(message: Column, fixed: Column) -> Column:
    """The message with :data:`FIELD` for everything that varies; a phrase said three times or more in a row is a field too."""
    parts = F.transform(F.regexp_extract_all(message, F.lit(TOKENS)), lambda t: F.when(t.rlike(NOT_WORD) | F.array_contains(fixed, t), t).otherwise(F.lit(FIELD)))
    join_fields = lambda text: F.regexp_replace(text, rf"[-+.]*{FIELD}(?:[\s./\\+-]*{FIELD})*", FIELD)
    masked = join_fields(F.array_join(parts, ""))
    folded = join_fields(F.regexp_replace(masked, r"(?s)(\b\p{L}[^" + FIELD + r"]{2,79}?)\1{2,}", FIELD))
    return F.when(folded.rlike(LETTERS), folded).otherwise(masked)


def fits(message: Column, literals: Column) -> Column:
    """Whether the message is the literals in order, with at least one character between each two."""
    first, last, count = F.element_at(literals, 1), F.element_at(literals, -1), F.size(literals)

    def find(end: Column, literal: Column) -> Column:  # end of the text used so far; null once a literal is missing
        at = F.position(literal, message, end + 2)
        return F.when(at > 0, at + F.length(literal) - 1)

    inner = F.slice(literals, 2, F.greatest(count - 2, F.lit(0)))
    end = F.aggregate(inner, F.length(first), find)
    spread = F.startswith(message, first) & F.endswith(message, last) & F.coalesce(end + 1 + F.length(last) <= F.length(message), F.lit(False))
    return F.when(count == 1, message == first).otherwise(spread)


def expression(template: Column) -> Column:
    """The template as an anchored rule expression with the groups ``field_1``, ``field_2``, ..."""
    quoted = F.transform(F.split(template, FIELD), lambda text: F.regexp_replace(text, r"([\\.^$|?*+()\[\]{}])", r"\\$1"))
    numbered = F.transform(quoted, lambda text, i: F.when(i == 0, text).otherwise(F.concat(F.lit("(?P<field_"), i.cast("string"), F.lit(">(?s:.+))"), text)))
    whole = F.concat(F.lit("^"), F.array_join(numbered, ""), F.lit("$"))
    return F.when(template == FIELD, F.lit("^(?P<field_1>(?s:.*))$")).otherwise(whole)


def message_templates(messages: DataFrame, confidence: float = 0.9, doubt: int = 2, share: float = 0.9) -> DataFrame:
    """(message, template, literal) of distinct messages given as (message, n), ``n`` being how often each occurs.

    Of all templates that fit a message it gets the one with most ``literal``
    text, the first in string order among equals.  Messages without a word of
    three letters, empty ones included, share the template that is one field.
    Null messages have no row.
    """
    worded = messages.filter("message is not null").select("message", "n", candidate_words(F.col("message")).alias("words")).checkpoint()
    found = worded.join(fixed_words(worded, confidence, doubt, share), "words", "left")
    own = found.select("message", F.when(F.col("fixed").isNull(), F.lit(FIELD)).otherwise(skeleton(F.col("message"), F.col("fixed"))).alias("template")).checkpoint()
    templates = own.select("template").distinct().withColumn("literals", F.split("template", FIELD))
    longest = F.array_max(F.transform(F.filter(word_runs(F.col("template")), lambda w: w.rlike(LETTERS)), lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))
    keyed = templates.withColumn("word", longest["word"]).filter("word is not null")
    # a template's words are whole words of every message that it fits
    near = worded.select("message", F.explode(word_runs(F.col("message"))).alias("word")).join(keyed, "word")
    literal = F.length(F.array_join("literals", ""))
    fitting = near.filter(fits(F.col("message"), F.col("literals"))).select("message", F.struct((-literal).alias("order"), "template").alias("t"))
    rest = own.filter(F.col("template") == FIELD).select("message", F.struct(F.lit(0).alias("order"), "template").alias("t"))
    return fitting.union(rest).groupBy("message").agg(F.min("t").alias("t")).select("message", "t.template", (-F.col("t.order")).alias("literal"))
