"""Personal data replaced by made-up values of the same kind and format.

Addresses, phone numbers, network addresses, card numbers and names after a title are
found in every text. Each different value gets one surrogate, derived from a keyed
hash of the value without its formatting, so mentions that refer to the same thing
still do, across documents and spellings. Names are replaced part by part, wherever a
document has them: where it speaks of Mr John Smith, a later John Smith or Smith gets
the same new name. Digits stay digits and letters letters, card numbers keep valid
check digits, a woman's name stays a woman's in its own script. Surrogates are then
compared: where two values would share one, or one equals a value that really occurs,
it is drawn anew, and longer if its format is short.

Everything is made of DataFrame functions; texts are only moved where a table of what
to replace is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.llm.line_dedup import small_side
from fieldkit.session import write_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Titles that tell a woman's and a man's name.
WOMEN = ("Mrs", "Ms", "Miss", "Madame", "Mme", "Frau", "Señora", "Sra", "Госпожа", "госпожа", "Г-жа")
MEN = ("Mr", "Sir", "Monsieur", "Herr", "Señor", "Sr", "Господин", "господин", "Г-н")
#: Titles of either.
ANYONE = ("Dr", "Prof", "Professor", "Доктор", "доктор")
_TITLES = rf"(?:(?:{'|'.join((*WOMEN, *MEN, *ANYONE))})\.?\x20)+"
_NAME = r"\p{Lu}(?:\p{L}++|(?=['’]))(?:[-'’]\p{Lu}\p{L}++)*+"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "network": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": r"(?<![\d+])(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\d)",
    # With a country code; then as written in North America, France, Germany and Spain.
    "phone": r"(?<![\d+])(?:\+\d(?:[ .()/-]{0,2}\d){7,14}"
             r"|(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}"
             r"|0[1-9](?:[ .-]\d\d){4}|(?:0\d{2,4}[ /-]|\(0\d{2,4}\)\x20?)\d{5,8}|[6-9]\d\d(?:\x20\d\d){3})(?!\d)",
    "name": rf"(?<![\p{{L}}-]){_TITLES}{_NAME}(?:\x20(?:\p{{Lu}}\.\x20)?{_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What may be replaced once it is known: all but names, and any capitalised word outside an address.
KNOWN = "|".join([*(f"(?:{p})" for k, p in PATTERNS.items() if k != "name"), rf"(?<![\p{{L}}'’-]){_NAME}(?![\w.%+-]*+@)"])
#: Given names by script and gender, and syllables for family names.
GIVEN = {
    ("latin", "f"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("latin", "m"): ("Adam", "David", "Erik", "Jonas", "Lukas", "Martin", "Oscar", "Victor"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"),
}
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "ве", "зи", "лу"),
}
#: Redrawings before the values of a kind are taken to outnumber its surrogates.
DRAWS = 50
#: Parts of names, in the order in which one that is used as several is taken.
PARTS = ("family", "man", "woman")


def kind_of(value: Column) -> Column:
    kind = F.lit("name")
    for name in ("phone", "card", "network", "email"):
        kind = F.when(value.rlike(rf"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    # Numbers in groups or of the usual 16 digits are taken for cards even if mistyped, others by their check digit.
    return F.when((kind == "card") & ~value.rlike(r"[ -]|^\d{16}$") & ~F.call_function("luhn_check", value), None).otherwise(kind)


def parts_of(mention: Column, kind: Column) -> Column:
    """The (value, kind, guessed) to be replaced in a mention: itself, or the parts of a name.

    Where the title leaves it open, a given name that ends in a or я is guessed to be a woman's.
    """
    title = F.regexp_extract(mention, f"^{_TITLES}", 0)
    words = F.filter(F.split(F.regexp_replace(mention, f"^{_TITLES}", ""), " "), lambda w: ~w.endswith("."))
    told = [title.rlike(rf"(?:^|\x20)(?:{'|'.join(titles)})\.?\x20") for titles in (WOMEN, MEN)]

    def part(word: Column, i: Column) -> Column:
        given = F.when(told[0], "woman").when(told[1], "man").when(word.rlike("[aя]$"), "woman").otherwise("man")
        family = i == F.size(words) - 1
        return F.struct(word.alias("value"), F.when(family, "family").otherwise(given).alias("kind"), ~(family | told[0] | told[1]).alias("guessed"))

    whole = F.array(F.struct(mention.alias("value"), kind.alias("kind"), F.lit(False).alias("guessed")))
    parts = "array<struct<value: string, kind: string, guessed: boolean>>"
    return F.when(kind == "name", F.transform(words, part).cast(parts)).otherwise(whole.cast(parts))


def bare(value: Column, kind: Column) -> Column:
    """The value without formatting: what different spellings of it share."""
    return F.when(kind.isin("card", "phone"), F.regexp_replace(value, "[^0-9]", "")).otherwise(F.lower(value))


def _number(digest: Column, at: Column) -> Column:
    """A number from 0 to 65535 from four hex digits of the digest."""
    return F.conv(F.substr(digest, F.pmod(at * 4, F.lit(124)).cast("int") + 1, F.lit(4)), 16, 10).cast("int")


def _same_format(value: Column, digest: Column, kept: Column, ends: Column) -> Column:
    """Digits and Latin letters redrawn, but for the first ``kept`` and all from place ``ends`` on.

    The n-th digit or letter is drawn from the n-th place of the digest, so marks
    between them make no difference.
    """
    def redraw(i: Column) -> Column:
        char = F.substr(value, i, F.lit(1))
        nth = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9A-Za-z]", ""))
        drawn = _number(digest, nth)
        letter = F.substr(F.lit("abcdefghijklmnopqrstuvwxyz"), F.pmod(drawn, F.lit(26)) + 1, F.lit(1))
        return (F.when((i <= kept) | (i >= ends), char)
                .when(char.rlike("[0-9]"), F.pmod(drawn, F.lit(10)).cast("string"))
                .when(char.rlike("[a-z]"), letter).when(char.rlike("[A-Z]"), F.upper(letter)).otherwise(char))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), redraw), "")


def _pick(options: tuple[str, ...], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), F.pmod(number, F.lit(len(options))) + 1)


def _syllables(script: str, digest: Column, count: Column) -> Column:
    """Up to 13 syllables."""
    return F.array_join(F.slice(F.array(*(_pick(SYLLABLES[script], _number(digest, F.lit(i))) for i in range(1, 14))), F.lit(1), count), "")


def _other_name(value: Column, kind: Column, digest: Column, longer: Column) -> Column:
    """A family name, or a given name of the same gender, in the same script."""
    made = {}
    for script in SYLLABLES:
        given = F.when(kind == "woman", _pick(GIVEN[script, "f"], _number(digest, F.lit(0)))).otherwise(
            _pick(GIVEN[script, "m"], _number(digest, F.lit(0))))
        made[script] = F.when(kind == "family", F.initcap(_syllables(script, digest, longer + 5))).otherwise(
            F.concat(given, _syllables(script, digest, longer)))
    return F.when(value.rlike(r"\p{IsCyrillic}"), made["cyrillic"]).otherwise(made["latin"])


def _checked(number: Column) -> Column:
    """The card number with its last digit set to the right check digit."""
    def finish(start: Column) -> Column:
        right = [F.when(F.call_function("luhn_check", F.concat(F.regexp_replace(start, "[^0-9]", ""), F.lit(str(d)))), str(d)) for d in range(10)]
        return F.concat(start, F.coalesce(*right))

    # As the variable of a lambda, the number is made only once.
    return F.element_at(F.transform(F.array(F.regexp_replace(number, ".$", "")), finish), 1)


def surrogate(value: Column, kind: Column, digest: Column, draw: Column) -> Column:
    """The ``draw``-th surrogate; names and addresses grow with the draws."""
    length = F.length(value)
    longer = F.least(draw, F.lit(8))
    country = F.length(F.regexp_extract(value, r"^(\+(?:[17]|\d\d)|0)?", 0))
    domain_end = length - F.length(F.substring_index(value, ".", -1)) + 1
    octets = F.concat_ws(".", *(F.pmod(_number(digest, F.lit(i)), F.lit(256)).cast("string") for i in range(4)))
    return (F.when(kind == "email", F.concat(_syllables("latin", digest, longer), _same_format(value, digest, F.lit(0), domain_end)))
            .when(kind == "network", octets)
            .when(kind == "card", _checked(_same_format(value, digest, F.lit(1), length + 1)))
            .when(kind == "phone", _same_format(value, digest, country, length + 1))
            .otherwise(_other_name(value, kind, digest, longer)))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for the different strings of ``values`` (value, kind, guessed)."""
    spark = values.sparkSession
    known = values.distinct().withColumn("bare", bare(F.col("value"), F.col("kind")))
    # A part of a name is one kind everywhere: as told before as guessed, a family name first.
    uses = known.groupBy("bare").agg(F.min(F.struct("guessed", "kind"))["kind"].alias("kind"))
    known = known.select("value", "bare").distinct().join(uses, "bare").withColumns({
        "pool": F.when(F.col("kind").isin(*PARTS), "name").otherwise(F.col("kind")), "draw": F.lit(0)})
    known = write_table(known, spark, "personal_values")
    real = known.select("pool", F.col("bare").alias("taken")).distinct().withColumn("real", F.lit(True))
    for _ in range(DRAWS):
        digest = F.sha2(F.concat_ws("\0", F.lit(key), "kind", "bare", F.col("draw").cast("string")), 256)
        digest = F.concat(digest, F.sha2(digest, 256))
        drawn = known.withColumn("digest", digest)
        drawn = drawn.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("digest"), F.col("draw"))).drop("digest")
        shared = Window.partitionBy("pool", "taken")
        drawn = drawn.withColumn("taken", bare(F.col("surrogate"), F.col("kind"))).join(real, ["pool", "taken"], "left").withColumn(
            "clash", F.col("real").isNotNull() | (F.col("bare") != F.min("bare").over(shared)))
        # Every spelling of a value is drawn anew if one of them clashes.
        drawn = drawn.withColumn("clash", F.max("clash").over(Window.partitionBy("pool", "bare")))
        drawn = write_table(drawn.drop("taken", "real"), spark, "personal_values")
        if not drawn.where("clash").limit(1).count():
            return drawn.select("value", "surrogate")
        known = drawn.withColumn("draw", F.col("draw") + F.col("clash").cast("int")).drop("surrogate", "clash")
    raise ValueError("there are more personal values of one kind than surrogates for them")


def replaced(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in text replaced, plus n_replaced, the number of values
    and parts of names replaced.

    ``key`` decides the surrogates: the same key gives the same ones, and without it
    they cannot be traced back. Null and empty texts pass unchanged; null and repeated
    ids are served by all values found under the same id; other columns stay, but for an
    n_replaced that was there before.
    """
    spark = docs.sparkSession
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    hits = write_table(docs.select("doc_id", found.alias("values")).where(F.size("values") > 0), spark, "personal_hits")
    each = hits.select("doc_id", F.explode("values").alias("value"))
    each = write_table(each.withColumn("kind", kind_of(F.col("value"))), spark, "personal_kinds").where("kind IS NOT NULL")
    each = each.select("doc_id", F.inline(parts_of(F.col("value"), F.col("kind")))).distinct()
    new = each.select("doc_id", "value").distinct().join(surrogates(each.drop("doc_id"), key), "value").groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_new"))
    new = small_side(write_table(new, spark, "personal_surrogates"))
    between, known = F.split("text", KNOWN, -1), F.regexp_extract_all("text", F.lit(KNOWN), F.lit(0))
    pieces = F.zip_with(between, known, lambda a, b: F.concat(a, F.coalesce(F.element_at(F.col("_new"), b), b, F.lit(""))))
    some = F.col("_new").isNotNull() & F.col("text").isNotNull()
    return docs.join(new, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").withColumns({
        "n_replaced": F.when(some, F.size(F.filter(known, lambda b: F.map_contains_key("_new", b)))).otherwise(0),
        "text": F.when(some, F.array_join(pieces, "")).otherwise(F.col("text")),
    }).drop("_doc_id", "_new")
