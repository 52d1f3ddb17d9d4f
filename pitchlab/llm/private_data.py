"""Replace personal data in texts by invented values of the same kind and shape.

The same value gets the same replacement everywhere, so that mentions of one person still
belong together, and different values get different replacements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchlab.llm.tables import read_table
from pitchlab.session import storage_dir

# Forms of address, by gender, and the names that follow them.
MALE = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Señorita", "Sra", "госпожа")
EITHER = ("Dr", "Prof", "Professor", "Doctor", "Doktor", "Dra", "доктор", "профессор")
TITLES = rf"(?:(?:{'|'.join(MALE + FEMALE + EITHER)})\.? )++"
# A name ends before a possessive s.
NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:(?!['’]s(?!\p{L}))['’-]\p{L}[\p{L}\p{M}]*+)*+"
PERSON = rf"(?<![\p{{L}}\p{{N}}]){TITLES}{NAME}(?: {NAME})?"
NAME_KINDS = ("male", "female", "given", "family")

PATTERNS = (
    # Email addresses, tried only from the start of a run of their characters, which holds a letter or digit.
    r"(?<![\p{L}\p{N}._%+-])(?=[._%+-]*+[\p{L}\p{N}])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    # IPv4 addresses.
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    # International bank account numbers.
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    # Card numbers, in one run or in groups of four.
    r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])",
    # Social security numbers.
    r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    # Phone numbers: with an area code in brackets, with a country code, or in three groups after an optional one.
    r"(?<![\p{L}\p{N}])(?:\+?\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    r"(?<![\p{L}\p{N}.-])(?:\d{1,3}[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)",
    PERSON,
)
PRIVATE = "|".join(PATTERNS)

# Invented given names by gender; further ones, and all family names, are put together from syllables.
GIVEN = {
    "male": ("Arlen", "Bodo", "Corvin", "Dario", "Edric", "Fabio", "Goran", "Henrik", "Ivo", "Joris", "Kilian", "Leandro"),
    "female": ("Alba", "Birte", "Celia", "Dorit", "Elina", "Fenja", "Greta", "Helia", "Ilka", "Jorina", "Kaia", "Liana"),
    "male_cyrillic": ("Арсен", "Богдан", "Вадим", "Глеб", "Демид", "Захар", "Игнат", "Клим", "Лев", "Марк", "Назар", "Остап"),
    "female_cyrillic": ("Агата", "Белла", "Влада", "Галина", "Дина", "Злата", "Инга", "Клара", "Лада", "Мира", "Нонна", "Оксана"),
}
GIVEN |= {f"given{script}": GIVEN[f"male{script}"] + GIVEN[f"female{script}"] for script in ("", "_cyrillic")}
SYLLABLES = ("ba", "del", "fi", "gor", "hal", "ke", "lun", "mar", "no", "pel", "ri", "san", "tor", "ul", "ve", "zan")
SYLLABLES_CYRILLIC = ("ба", "дел", "фи", "гор", "хал", "ке", "лун", "мар", "но", "пел", "ри", "сан", "тор", "ул", "ве", "зан")
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PART = "struct<kind:string,value:string>"


def _part(kind: Column | str, value: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(kind.alias("kind"), value.alias("value")).cast(PART)


def _person(found: Column) -> Column:
    """Forms of address with a name, as parts: given and family name, and what stays around them."""
    titles = F.regexp_extract(found, f"^{TITLES}", 0)
    name = F.split(F.substring(found, F.length(titles) + 1, F.length(found)), " ", 2)
    words = F.split(F.translate(titles, ".", ""), " ")
    gender = F.lit("given")
    for kind, forms in (("female", FEMALE), ("male", MALE)):
        gender = F.when(F.arrays_overlap(words, F.array(*map(F.lit, forms))), kind).otherwise(gender)
    given = F.when(F.size(name) > 1, F.array(_part(gender, name[0]), _part("", F.lit(" ")))).otherwise(
        F.array().cast(f"array<{PART}>")
    )
    return F.concat(F.array(_part("", titles)), given, F.array(_part("family", F.get(name, F.size(name) - 1))))


def _names(found: Column) -> Column:
    """The different names after forms of address; those whose gender is known come first, family names last."""
    persons = F.flatten(F.transform(F.filter(found, lambda f: f.rlike(f"^(?:{PERSON})$")), _person))

    def of(*kinds: str) -> Column:
        return F.filter(persons, lambda p: p["kind"].isin(*kinds))

    return F.array_distinct(F.concat(of("male", "female"), of("given"), of("family")))


def _with_bare_names(names: Column) -> Column:
    """A pattern of all private data and of the names as whole words, longer ones first."""
    words = F.array_distinct(F.filter(F.transform(names, lambda n: n["value"]), lambda v: F.length(v) > 1))
    longest = F.transform(F.sort_array(F.transform(words, lambda v: F.struct(F.length(v).alias("size"), v.alias("word"))), False), lambda w: w["word"])
    bare = F.concat(F.lit(PRIVATE + r"|(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join(longest, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    return F.when(F.size(words) > 0, bare).otherwise(F.lit(PRIVATE))


def _parts(found: Column, names: Column) -> Column:
    """A found value as parts to replace, and parts of the kind '' that stay: titles and the space between names.

    A name is of the same kind wherever it stands in the document.
    """

    def known(value: Column) -> Column:
        return F.get(F.filter(names, lambda n: n["value"] == value), F.lit(0))

    person = F.transform(_person(found), lambda p: F.when(p["kind"] == "", p).otherwise(known(p["value"])))
    return F.when(found.rlike(f"^(?:{PERSON})$"), person).when(known(found).isNotNull(), F.array(known(found))).otherwise(
        F.array(
            _part(
                F.when(found.contains("@"), "email")
                .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
                .when(found.rlike(r"^(\d{13,19}|\d{4}([ -]\d{4}){3})$"), "card")
                .when(found.rlike("^[A-Z]"), "account")
                .otherwise("number"),
                found,
            )
        )
    )


def _checksum(digits: Column) -> Column:
    """Sum of the digits as card numbers count it: every second one from the right doubled."""
    size = F.size(digits)
    return F.aggregate(
        F.transform(
            digits,
            lambda d, at: F.when((size - at) % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d),
        ),
        F.lit(0),
        lambda total, d: total + d,
    )


def _replacement(secret: str) -> Column:
    """A keyed value of the same kind, gender, script and shape for the columns ``kind``, ``value`` and ``attempt``."""
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, value, F.col("attempt")), 512)

    def draw(at: Column | int, below: int) -> Column:
        """A number from 0 to ``below`` - 1 for a place."""
        start = (F.lit(at) if isinstance(at, int) else at) * 3 % 122 + 1
        return (F.conv(F.substring(digest, start, F.lit(6)), 16, 10).cast("long") % below).cast("int")

    def pick(values: tuple[str, ...] | str, at: Column | int) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), draw(at, len(values)) + 1)

    def reshaped(text: Column, keep: Column) -> Column:
        """Other letters and digits in the same places, after ``keep`` characters that stay."""
        return F.array_join(
            F.transform(
                F.split(text, ""),
                lambda c, at: F.when(at < keep, c)
                .when(c.rlike(r"\d"), draw(at, 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.substring(F.lit(UPPER), draw(at, 26) + 1, F.lit(1)))
                .when(c.rlike(r"\p{L}"), F.substring(F.lit(LOWER), draw(at, 26) + 1, F.lit(1)))
                .otherwise(c),
            ),
            "",
        )

    cyrillic = value.rlike(r"\p{IsCyrillic}")

    def longer(values: tuple[str, ...] | str, after: int) -> Column:
        """One more value for every attempt beyond ``after``, so that free replacements never run out."""
        places = F.sequence(F.lit(after + 1), F.greatest(F.col("attempt"), F.lit(after + 1)))
        added = F.array_join(F.transform(places, lambda k: pick(values, 9 + 2 * (k - after - 1))), "")
        return F.when(F.col("attempt") > after, added).otherwise("")

    def built(syllables: tuple[str, ...]) -> Column:
        more = longer(syllables, 2)
        return F.initcap(F.concat(*(pick(syllables, k) for k in (3, 5, 7)), more))

    family = F.when(cyrillic, built(SYLLABLES_CYRILLIC)).otherwise(built(SYLLABLES))
    given = F.when(F.col("attempt") > 0, family)
    for gender in ("male", "female", "given"):
        given = given.when((kind == gender) & cyrillic, pick(GIVEN[f"{gender}_cyrillic"], 1)).when(kind == gender, pick(GIVEN[gender], 1))
    shaped_name = F.when(kind == "family", family).otherwise(given)
    shaped_name = F.when(value == F.upper(value), F.upper(shaped_name)).otherwise(shaped_name)

    # Numbers of an address stay below 200, and keep their length while there are enough of it.
    short = F.col("attempt") <= 6
    octets = F.transform(
        F.split(value, r"\."),
        lambda part, at: F.when(short & (F.length(part) == 1), draw(at, 10))
        .when(short & (F.length(part) == 2), 10 + draw(at, 90))
        .otherwise(100 + draw(at, 100))
        .cast("string"),
    )
    # The last digit of a card keeps the checksum as valid or invalid as it was.
    def digits(text: Column) -> Column:
        return F.transform(F.split(F.regexp_replace(text, r"\D", ""), ""), lambda d: d.cast("int"))

    first = reshaped(value, F.lit(1))
    opened = F.concat(F.substring(first, F.lit(1), F.length(first) - 1), F.lit("0"))
    card = F.concat(
        F.substring(opened, F.lit(1), F.length(opened) - 1),
        F.pmod(_checksum(digits(value)) - _checksum(digits(opened)), F.lit(10)).cast("string"),
    )
    ending = F.regexp_extract(value, r"\.[^.]*$", 0)
    email = F.concat(longer(LOWER, 3), reshaped(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), F.lit(0)), ending)
    return (
        F.when(kind.isin(*NAME_KINDS), shaped_name)
        .when(kind == "email", email)
        .when(kind == "address", F.array_join(octets, "."))
        .when(kind == "card", card)
        .when(kind == "account", reshaped(value, F.lit(2)))
        .otherwise(F.concat(reshaped(value, F.length(F.regexp_extract(value, r"^(?:\+\d{1,3}|\d{1,3}[ .-](?=\d{3}[ .-]\d{3}[ .-]))", 0))), longer("0123456789", 6)))
    )


def distinct_replacements(values: DataFrame, secret: str) -> DataFrame:
    """Replacements for different (kind, value) rows; none occurs twice or is a value itself.

    Values that collide draw again until none is left; the first in order keeps its draw. Later
    draws are longer, so this ends however many values there are.
    """
    drawn = values.select("kind", "value", F.lit(0).alias("attempt")).withColumn("other", _replacement(secret)).checkpoint()
    real = values.select(F.col("value").alias("other"), F.lit(True).alias("real")).distinct()
    while True:
        order = Window.partitionBy("other").orderBy("attempt", "kind", "value")
        judged = drawn.join(real, "other", "left").withColumn("again", F.col("real").isNotNull() | (F.row_number().over(order) > 1))
        if not judged.where("again").take(1):
            return drawn.select("kind", "value", "other")
        drawn = (
            judged.withColumn("attempt", F.col("attempt") + F.col("again").cast("int"))
            .select("kind", "value", "attempt", F.when(F.col("again"), _replacement(secret)).otherwise(F.col("other")).alias("other"))
            .checkpoint()
        )


def replace_private_data(docs: DataFrame, secret: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with their personal data replaced, and ``n_private``, how many mentions that were.

    Covers email and IPv4 addresses, bank account, card, social security and phone numbers,
    and names after a form of address, whose gender and script are kept, with all other mentions
    of these names in the document. ``secret`` keys the
    choice: with the same one, the same value is replaced alike in every run, unless it has to
    give way to another value. Texts without personal data, and null texts, stay as they are.
    """
    storage_dir(docs.sparkSession)
    found = F.coalesce(F.regexp_extract_all(text_column, F.lit(PRIVATE), F.lit(0)), F.array().cast("array<string>"))
    marked = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"), found.alias("found"))

    def restored(rows: DataFrame, text: Column) -> DataFrame:
        kept = [c for c in docs.columns if c != "n_private"]
        columns = (text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in kept)
        return rows.select(*columns, F.size("found").alias("n_private"))

    clean = restored(marked.where(F.size("found") == 0), F.col("text"))
    private = marked.where(F.size("found") > 0).withColumn("names", _names(F.col("found")))
    private = private.withColumn("pattern", _with_bare_names(F.col("names")))
    private = private.withColumn("found", F.when(F.size("names") > 0, F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).otherwise(F.col("found")))
    private = private.withColumn("parts", F.transform("found", lambda f: _parts(f, F.col("names"))))
    mentioned = private.select(F.col("id").alias("in_document"), F.explode(F.array_distinct(F.flatten("parts"))).alias("part"))
    mentioned = mentioned.where("part.kind != ''").select("in_document", "part.*").checkpoint()
    replacements = distinct_replacements(mentioned.select("kind", "value").distinct(), secret)
    by_document = (
        mentioned.distinct()
        .join(replacements, ["kind", "value"])
        .groupBy("in_document")
        .agg(F.map_from_entries(F.collect_list(F.struct(_part(F.col("kind"), F.col("value")), "other"))).alias("others"))
    )
    joined = private.join(by_document, F.col("id").eqNullSafe(F.col("in_document")))

    def rendered(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda p: F.when(p["kind"] == "", p["value"]).otherwise(F.col("others")[p])), "")

    text = F.array_join(
        F.zip_with(
            F.split("text", F.col("pattern"), -1), F.transform("parts", rendered), lambda before, other: F.concat(before, F.coalesce(other, F.lit("")))
        ),
        "",
    )
    return clean.unionByName(restored(joined, text))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with invented values in place of personal data."""
    return replace_private_data(read_table(spark, data_dir, "documents"), secret="pitchlab")
