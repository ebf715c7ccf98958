"""Personal data replaced by keyed surrogates of the same kind and format.

Detected are e-mail addresses, telephone, card and social-security numbers, IPv4 addresses, long
hexadecimal secrets, and names that follow a title. A telephone number is grouped 3-3-4, or in any
way after `+` and a country code. A name runs over initials, particles such as "van", and up to
eight capitalised words, which may hold hyphens, apostrophes and inner capitals.

- **Consistent.** A surrogate depends on the secret key and the entity alone, so all mentions of an
  entity, in all documents, get the same one. Mentions are compared without case and punctuation.
  A surname's surrogate depends on the surname alone, so "Mr. Smith" still names the same person as
  "Mr. John Smith" does, and is as ambiguous as before where there are several.
- **Alike.** Each letter is replaced by a letter of its case and script and each digit by a digit;
  punctuation, telephone country codes, the end of a domain and titles stay. A given name is
  exchanged for one of the gender that the title tells; initials follow it where a surname has more
  bearers than there are such names.
- **Distinct.** All surrogates are compared with each other and with all detected entities. Where two
  meet, all but one are drawn again, until none do.

Only documents with an entity are shuffled, and the dictionary of entities is a distributed table.
Everything is built from Spark's own functions.

A null text stays null. Repeated rows are replaced alike. A text that is one long entity is handled
like any other. Columns besides the id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.landing import land
from stationlab.llm.quality import bind

TITLES = {
    "m": "Mr|Herr|Monsieur|Señor|Sr|Don",
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Doña",
    "n": "Dr|Prof",
}
GIVEN_NAMES = {
    "m": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Max Nils Oscar Paul",
    "f": "Anna Berta Clara Diana Emma Flora Greta Hanna Irene Julia Klara Laura Maria Nora Olga Paula",
    "n": "Alex Charlie Dana Eden Francis Jamie Jordan Kim Lee Noel Pat Robin Sam Sasha Toni Val",
}
_TITLE = "|".join(TITLES.values())
_TITLES = rf"(?:(?:{_TITLE})\.? ){{1,3}}"
# Repeated groups are bounded, since the regex engine recurses into them.
_PARTICLE = (r"(?:(?:van|von|vom|zu|zur|der|den|ter|ten|de|del|della|di|da|do|dos|das|du|des|la|las|los|le"
             r"|el|al|bin|ibn)[ -]|[dl]['’])")
_JOINT = r"(?:-|['’](?!(?:[sSd]|ll|ve|re)(?!\p{L})))(?=\p{L})"  # not the one of "Smith's"
_WORD = (rf"(?!(?:{_TITLE}|Jr|II|III|IV)(?!\p{{L}}))\p{{Lu}}(?:{_JOINT})?[\p{{L}}\p{{M}}]++"
         rf"(?:{_JOINT}[\p{{L}}\p{{M}}]++){{0,5}}")
_NAME_PART = rf"(?:\p{{Lu}}(?:\.[ -]?| )|{_PARTICLE}){{0,5}}{_WORD}"
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
_DIGIT = r"[ .()/-]{0,3}\d"
# Where a country's numbers have one length, a number that follows in the text is not taken along.
_ABROAD = (rf"\+(?:(?:33|34|41)(?:{_DIGIT}){{9}}|(?:1|44|52)(?:{_DIGIT}){{10}}"
           rf"|{_COUNTRY}(?:{_DIGIT}){{6,12}})(?!\d)")
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\b\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
             rf"|(?<![\d+]){_ABROAD}",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])",
    "name": rf"(?<!\p{{L}}){_TITLES}{_NAME_PART}(?: {_NAME_PART}){{0,7}}",
}
ANY = "|".join(PATTERNS.values())
# Parts of a mention that stay: a title, a country code, or an e-mail's top-level domain.
KEPT_START = {"name": rf"^{_TITLES}",
              "phone": rf"^\+(?:\d{{1,3}}(?=[ .-])|{_COUNTRY})[ .-]?(?:\(0\) ?)?"}
# Given names, particles and surname.
NAME_SPLIT = rf"^(.*?)(?<![^ .])((?:{_PARTICLE}){{0,5}})([^ .]+)$"
KEPT_END = {"email": r"\.[A-Za-z]+$"}
ALPHANUMERIC = r"[\p{L}\p{N}]"
# (first, last) letter of each range whose letters are exchanged within it.
ALPHABETS = (("a", "z"), ("A", "Z"), ("α", "ρ"), ("Α", "Ρ"), ("а", "я"), ("А", "Я"))
PLAIN = (("a", "z"), ("A", "Z"))  # for all other letters, accented ones among them


def pick(kind: Column, choices: dict[str, Column], otherwise: Column) -> Column:
    for name, value in choices.items():
        otherwise = F.when(kind == name, value).otherwise(otherwise)
    return otherwise


def mention_parts(mention: Column) -> Column:
    """`kind`, and the `start`, `given`, `joint`, `core` and `end` of a mention.

    Only the core is replaced, and the given names of a person, whose core is the surname.
    """
    kind = F.lit("name")
    for name in reversed([k for k in PATTERNS if k != "name"]):
        kind = F.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), F.lit(name)).otherwise(kind)
    start = pick(kind, {k: F.regexp_extract(mention, p, 0) for k, p in KEPT_START.items()}, F.lit(""))
    end = pick(kind, {k: F.regexp_extract(mention, p, 0) for k, p in KEPT_END.items()}, F.lit(""))
    core = F.substring(mention, F.length(start) + 1, F.length(mention) - F.length(start) - F.length(end))
    given, joint, surname = (F.when(kind == "name", F.regexp_extract(core, NAME_SPLIT, k)) for k in (1, 2, 3))
    return F.struct(kind.alias("kind"), start.alias("start"), F.coalesce(given, F.lit("")).alias("given"),
                    F.coalesce(joint, F.lit("")).alias("joint"), F.coalesce(surname, core).alias("core"),
                    end.alias("end"))


def entity_of(kind: Column, core: Column, end: Column) -> Column:
    """What all mentions of an entity have in common."""
    digits = F.regexp_replace(core, r"\D", "")
    whole = F.lower(F.concat(core, end))
    return F.when(kind.isin("phone", "card", "ssn"), digits).when(
        kind.isin("name", "given"), F.regexp_replace(whole, r"[^\p{L}\p{M} ]", "")).otherwise(whole)


def draw(entity: Column, key: str, attempt: Column) -> Column:
    """128 hexadecimal digits that only the holder of the key can tell."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), entity, attempt.cast("string")), 512)


def interleaved(between: Column, items: Column) -> Column:
    """The text that begins with the first of `between`, goes on with the first of `items`, and so on."""
    return F.concat_ws("", F.flatten(F.zip_with(between, items, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))


def reshaped(core: Column, drawn: Column, hexadecimal: Column) -> Column:
    """`core` with each letter and digit replaced, by the digits drawn; the rest stays in place.

    The n-th letter or digit takes the n-th number drawn, so differently written mentions of one
    number agree. The time taken grows with the length of `core` and no faster.
    """
    characters = F.filter(F.split(core, ""), lambda c: c.rlike(ALPHANUMERIC))

    def at(known: Column, n: Column) -> Column:
        chunk = F.substring(F.sha2(F.concat(known, F.floor(n / 16).cast("string")), 256),
                            (n % 16) * 4 + 1, F.lit(4))
        return F.conv(chunk, 16, 10).cast("int")

    def other(c: Column, r: Column) -> Column:
        def letter(first: str, last: str) -> Column:
            letters = [F.lit(chr(k)) for k in range(ord(first), ord(last) + 1)]
            return F.element_at(F.array(*letters), r % len(letters) + 1)

        low, high = (letter(*ends) for ends in PLAIN)
        out = F.when(c.rlike(r"\p{Lu}"), high).when(c.rlike(r"\p{L}"), low).otherwise(c)
        for first, last in ALPHABETS:
            out = F.when(c.between(first, last), letter(first, last)).otherwise(out)
        low = F.element_at(F.array(*map(F.lit, "abcdef")), r % 6 + 1)
        out = F.when(hexadecimal & c.between("a", "f"), low).when(
            hexadecimal & c.between("A", "F"), F.upper(low)).otherwise(out)
        return F.when(c.between("0", "9"), (r % 10).cast("string")).otherwise(out)

    # Drawn once: the expression behind `drawn` may read the whole entity.
    numbers = bind(drawn, lambda known: F.transform(characters, lambda _, n: at(known, n)))
    replaced = F.zip_with(characters, numbers, other)
    return interleaved(F.split(core, ALPHANUMERIC, -1), replaced)


def surrogate(kind: Column, start: Column, core: Column, drawn: Column, attempt: Column) -> Column:
    """The replacement of a mention's core, or of given names. Names grow with the attempts, so that
    there are enough of them."""
    number = lambda k: F.conv(F.substring(drawn, 4 * k + 1, 4), 16, 10).cast("int")
    octets = F.concat_ws(".", *((number(k) % 254 + 1).cast("string") for k in range(4)))
    gender = F.when(start.rlike(rf"^(?:{TITLES['f']})\b"), "f").when(
        start.rlike(rf"^(?:{TITLES['m']})\b"), "m").otherwise("n")
    first = pick(gender, {g: F.element_at(F.split(F.lit(names), " "), number(0) % 16 + 1)
                          for g, names in GIVEN_NAMES.items()}, F.lit(""))
    more = F.when(kind == "given", F.repeat(F.lit("A. "), F.floor(attempt / 2).cast("int"))).when(
        kind == "name", F.repeat(F.lit("a"), F.floor(attempt / 8).cast("int"))).otherwise("")
    shaped = reshaped(F.concat(core, more), drawn, kind == "secret")
    given = F.when(core.rlike(r"^[A-ZÀ-Þ][A-Za-zÀ-ÿ'’-]+ "),
                   F.concat(first, F.regexp_extract(shaped, r"^\S+( .*)$", 1))).otherwise(shaped)
    return F.when(kind == "ip", octets).when(kind == "given", given).otherwise(shaped)


def entity_dictionary(mentions: DataFrame, key: str) -> DataFrame:
    """`kind`, `entity`, `attempt`: the draw for each entity under which no two surrogates meet.

    `mentions` has a row for each distinct mention (`kind`, `start`, `core`, `end`, `entity`).
    """
    entities = land(mentions.groupBy("kind", "entity").agg(
        F.min(F.struct("start", "core", "end")).alias("shown")), "entities")
    open_ = entities.select("kind", "entity", "shown", F.lit(0).alias("attempt"))
    settled = None
    while True:
        drawn = surrogate(F.col("kind"), F.col("shown.start"), F.col("shown.core"),
                          draw(F.col("entity"), key, F.col("attempt")), F.col("attempt"))
        named = open_.withColumn("became", entity_of(F.col("kind"), drawn, F.col("shown.end")))
        taken = entities.select("kind", F.col("entity").alias("became"), F.lit(True).alias("known"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "became", F.lit(True))).distinct()
        order = Window.partitionBy("kind", "became").orderBy("entity")
        tried = land(named.join(taken, ["kind", "became"], "left")
                     .withColumn("fine", F.col("known").isNull() & (F.row_number().over(order) == 1))
                     .drop("known"), "surrogates")
        fine = tried.where("fine").drop("fine")
        settled = fine if settled is None else settled.union(fine)
        open_ = (tried.where("not fine").withColumn("attempt", F.col("attempt") + 1)
                 .select("kind", "entity", "shown", "attempt"))
        if open_.isEmpty():
            return settled.select("kind", "entity", "attempt")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`doc_id`, `text` with surrogates, and `n_replaced`, for every row of `docs`."""
    found = F.regexp_extract_all(F.col("text"), F.lit(ANY), F.lit(0))
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marked = land(plain.withColumn("mentions", found).withColumn(
        "row", F.when(F.size("mentions") > 0, F.monotonically_increasing_id()))
        .where("row is not null"), "personal")
    parts = (marked.select("row", F.posexplode("mentions").alias("place", "mention"))
             .withColumn("p", mention_parts(F.col("mention"))).select("row", "place", "mention", "p.*")
             .withColumn("entity", entity_of(F.col("kind"), F.col("core"), F.col("end"))))
    distinct = land(parts.drop("row", "place").distinct(), "mentions")
    # Given names are told apart among the bearers of a surname.
    person = entity_of(F.lit("given"), F.col("given"), F.col("core"))
    people = distinct.where("given != ''").withColumn("person", person)
    entities = distinct.select("kind", "start", "core", "end", "entity").union(people.select(
        F.lit("given"), "start", "given", "core", "person"))
    dictionary = entity_dictionary(entities, key)
    bearers = dictionary.where("kind = 'given'").select(
        F.col("entity").alias("person"), F.col("attempt").alias("given_attempt"))
    front = surrogate(F.lit("given"), F.col("start"), F.col("given"),
                      draw(F.col("person"), key, F.col("given_attempt")), F.col("given_attempt"))
    fronted = (people.join(bearers, "person").withColumn("front", front).drop("person", "given_attempt")
               .unionByName(distinct.where("given = ''").withColumn("front", F.lit(""))))
    # A surrogate is made once for each way an entity is written.
    written = (fronted.join(dictionary, ["kind", "entity"])
               .select("mention", F.concat("start", "front", "joint", surrogate(
                   F.col("kind"), F.col("start"), F.col("core"),
                   draw(F.col("entity"), key, F.col("attempt")), F.col("attempt")), "end").alias("surrogate")))
    chosen = (parts.select("row", "place", "mention").join(written, "mention")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new")))
    joined = interleaved(F.split("text", ANY, -1), F.col("new.surrogate"))
    changed = (marked.join(chosen, "row")
               .select("doc_id", joined.alias("text"), F.size("new").alias("n_replaced")))
    untouched = plain.where(F.col("text").isNull() | ~F.col("text").rlike(ANY))
    return untouched.select("doc_id", "text", F.lit(0).alias("n_replaced")).union(changed)
