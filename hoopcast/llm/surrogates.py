"""Personal data and secrets replaced by keyed surrogates of the same kind.

Entities are e-mail addresses, card numbers, phone numbers, IPv4 addresses,
social security numbers, access keys, secrets and names after a form of
address.  An entity's surrogate follows from a secret key and the entity
alone, so every mention, in any document and any spacing, is replaced alike.
A name that follows a form of address is replaced wherever its document repeats
it, also without the form of address.
A number is a card's only if it is grouped like one and passes the check digit.
Surrogates keep the kind: a card number passes its check digit, digits and
letters stand where they stood, and a name keeps its gender, script and case.

Distinct entities get distinct surrogates that are no real entity of the
corpus: clashes are looked for over all entities and drawn again until none
is left.  Everything is built-in column functions; only entities, not texts,
are shuffled, and texts with entities once to receive their replacements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm import frames
from hoopcast.llm.frames import FILE, ROW

MALE = "Mr|Herr|Monsieur|Señor|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
TITLES = f"{MALE}|{FEMALE}"
NO_NAMES = ("AND|OR|BUT|NOT|IS|WAS|HAS|HAD|WHO|OF|AT|FOR|FROM|WITH|UND|ODER|IST|WAR|HAT|MIT|AUS|"
            "ET|OU|EST|DANS|AVEC|ES|FUE|CON|PARA|ИЛИ|НЕ|НА|БЫЛ|БЫЛА")
"""Words that often stand beside a name; in upper-case text only the word itself tells them from one."""
WORD = rf"(?!(?:{NO_NAMES})\b)\p{{Lu}}(?:\p{{L}}|['-](?![sS]\b)\p{{L}})++"
AFTER = r"(?<=\b(?i:password)=)"
HEX = "[0-9A-Fa-f]{32,}+"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]++(?:\.[\w-]++)+",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "card": r"(?<![\w.-])(?:[3-6]\d{12,18}|2[2-7]\d{14}|(?:[3-6]\d|2[2-7])\d\d(?:(?: \d{4}){3}|(?:-\d{4}){3})|"
            r"3[47]\d\d(?: \d{6} |-\d{6}-)\d{5})(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "ssn": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "secret": AFTER + rf"[^\s\"']++|\b{HEX}\b",
    "name": rf"(?<!\w)(?:{TITLES}|(?:{TITLES.upper()})(?=\.| \p{{Lu}}{{2}}))\.? {WORD}(?: {WORD})?",
}
"""What an entity of each kind looks like, the first that fits counts."""
ANY = "(?U)" + "|".join(f"(?:{p})" for p in PATTERNS.values())
HINT = rf"[@\d]|(?i:password)=|[A-Fa-f]{{32}}|{TITLES}|{TITLES.upper()}"
"""Every entity holds one of these; texts without are left alone at once."""
KEPT = ("title", "number")
"""Kinds that stay as written: forms of address, and numbers that look like a card's but fail its check digit."""
GROUPED = ("card", "phone", "ssn")
"""Kinds whose punctuation is only layout."""

SYLLABLES = {  # beginnings, middles and the endings of male, female and family names, sixteen or four each
    "latin": ("Al Be Ca Da El Fa Ga Ha Jo Ka Le Ma No Ra Sa Te",
              "be da fe ga la li lo ma mi na ne ri ro sa ti vi",
              {"male": "ro do us or", "female": "na la ia ne", "family": "ner man sen ley"}),
    "cyrillic": ("Ал Бе Ва Га Да Ев Жо За Ки Ле Ма Но Ро Са Те Фе",
                 "бе да ва га ла ли ло ма ми на не ри ро са ти ви",
                 {"male": "слав мир дор тин", "female": "на ла ия ра", "family": "ев ин ко ский"}),
}


def _names(text: Column) -> Column:
    """The words, in lower case, that follow a form of address in ``text``."""
    titled = F.regexp_extract_all(text, F.lit(f"(?U){PATTERNS['name']}"), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(titled, lambda t: F.slice(F.split(F.lower(t), " "), 2, 2))))


def _pattern(names: Column) -> Column:
    """``ANY``, or one of ``names`` by itself with a capital; longer names come before their beginnings."""
    alone = F.transform(F.sort_array(names, False), lambda n: F.concat(F.lit(r"|(?<!\w)(?=\p{Lu})(?i:"), n, F.lit(r")(?!\w)")))
    return F.concat(F.lit(ANY), F.array_join(alone, ""))


def _digit_sum(digits: Column, doubled: int) -> Column:
    """The sum behind a card's check digit; from the right, every second digit from ``doubled`` (0 or 1) on counts twice."""
    twice = lambda c: c.cast("int") * 2 % 10 + F.floor(c.cast("int") / 5)
    values = F.transform(F.split(F.reverse(digits), ""),
                         lambda c, i: F.when(i % 2 == doubled, twice(c)).otherwise(c.cast("int")).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _kind(mention: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(mention.rlike(f"(?U)^(?:{pattern.replace(AFTER, "")})$"), name).otherwise(kind)
    return kind


def _units(rows: DataFrame) -> DataFrame:
    """One row per part of a mention that is replaced by itself: each word of a name, else the whole.

    Adds ``part`` (order), ``unit`` (as written), ``kind`` and ``entity`` (what
    all mentions of the same thing share).
    """
    split = rows.select("*", F.posexplode(F.when(F.col("kind") == "name", F.split("mention", " "))
                                          .otherwise(F.array("mention"))).alias("part", "unit"))
    name, last = F.col("kind") == "name", F.size(F.split("mention", " ")) - 1
    gender = F.when(F.col("mention").rlike(rf"^(?:{FEMALE}|{FEMALE.upper()})[. ]"), "female").otherwise("male")
    own = F.when(last > 0, F.when(F.col("part") == last, "family").otherwise(gender))  # null for a name by itself
    among = F.min(own).over(Window.partitionBy(FILE, ROW, F.lower("unit")))  # "family" comes first
    role = F.when(own.isNull() | (among == "family"), F.coalesce(among, F.lit("family"))).otherwise(own)
    script = F.when(F.col("unit").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    digits = F.regexp_replace("unit", r"\D", "")
    kind = (F.when((F.col("kind") == "card") & (_digit_sum(digits, 1) % 10 != 0), "number").when(~name, F.col("kind")).when((F.col("part") == 0) & (last > 0), "title")
            .otherwise(F.concat_ws("-", script, role)))
    entity = (F.when(F.col("kind") == "phone", F.expr("right(regexp_replace(unit, '[^0-9]', ''), 10)"))
              .when(F.col("kind").isin(*GROUPED), digits)
              .when(F.col("kind").isin("key", "secret") & ~F.col("unit").rlike(f"^{HEX}$"), F.col("unit")).otherwise(F.lower("unit")))
    return split.select("*", entity.alias("entity"), kind.alias("unit_kind")).drop("kind").withColumnRenamed("unit_kind", "kind")


def _draw(secret: str) -> Column:
    """The surrogate of ``entity`` in its ``attempt``, a column of distinct entities."""
    seed = F.concat_ws("|", F.lit(secret), "kind", "entity", "attempt")
    noise = F.concat(*[F.sha2(F.concat(seed, F.lit(f"|{k}")), 256) for k in range(2)])

    def number(at: Column, below: int) -> Column:
        """A number from the two hex digits of the noise at ``at`` (from 0; it starts over after 64)."""
        return F.conv(F.substr(noise, (at % 64 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int") % below

    def letter(alphabet: str, at: Column) -> Column:
        return F.substr(F.lit(alphabet), number(at, len(alphabet)) + 1, F.lit(1))

    def like(text: Column) -> Column:
        """Digits for digits and letters for letters, all else as it stands."""
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), letter("0123456789", i))
                            .when(c.rlike("[A-Z]"), letter("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
                            .when(c.rlike(r"\p{L}"), letter("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)), "")

    entity = F.col("entity")
    domain = F.substring_index(entity, "@", -1)
    host = F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(secret), domain), 256), 1, 10), "0123456789", "ghijklmnop")
    body = F.concat(F.substring(entity, 1, 1), F.expr("substring(entity, 2, length(entity) - 2)"))
    digits = F.concat(F.substring(entity, 1, 1), F.substr(like(body), F.lit(2)))
    phone = F.concat(number(F.lit(61), 8) + 2, F.substr(like(entity), F.lit(2), F.lit(2)),
                     number(F.lit(62), 8) + 2, F.substr(like(entity), F.lit(5)))
    drawn = (F.when(F.col("kind") == "email", F.concat(like(F.substring_index(entity, "@", 1)), F.lit("@"), host, F.lit(".example")))
             .when(F.col("kind") == "card", F.concat(digits, ((10 - _digit_sum(digits, 0) % 10) % 10).cast("string")))
             .when(F.col("kind") == "phone", phone)
             .when(F.col("kind") == "ip", F.concat_ws(".", number(F.lit(0), 223) + 1, number(F.lit(1), 256), number(F.lit(2), 256), number(F.lit(3), 254) + 1))
             .when(F.col("kind") == "key", F.concat(F.lit("AKIA"), F.substr(like(entity), F.lit(5))))
             .when(entity.rlike("^[0-9a-f]+$") & (F.col("kind") == "secret"),
                   F.substr(F.repeat(noise, F.ceil(F.length(entity) / 128).cast("int")), F.lit(1), F.length(entity)))
             .when(F.col("kind").isin(*KEPT), entity))
    for script, (first, middle, endings) in SYLLABLES.items():
        pick = lambda words, at: F.element_at(F.array(*map(F.lit, words.split())), number(at, len(words.split())) + 1)
        inner = F.array_join(F.transform(F.sequence(F.lit(1), F.col("attempt") + 1), lambda k: pick(middle, k)), "")
        for ending, words in endings.items():
            drawn = drawn.when(F.col("kind") == f"{script}-{ending}",
                               F.lower(F.concat(pick(first, F.lit(0)), inner, pick(words, F.lit(63)))))
    return drawn.otherwise(like(entity))


def assign(entities: DataFrame, secret: str, work: str, most_draws: int = 50) -> DataFrame:
    """A surrogate for each distinct (kind, entity); no two share one, and none is itself in ``entities``."""
    drawn = frames.saved(entities.select("kind", "entity").distinct().withColumn("attempt", F.lit(0))
                         .withColumn("surrogate", _draw(secret)), f"{work}/draw-0")
    real = drawn.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    for k in range(1, most_draws):
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("first"))
        taken = (drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                 .withColumn("clash", ~F.col("kind").isin(*KEPT) & (F.col("real").isNotNull() | (F.col("first.entity") != F.col("entity")))))
        taken = frames.saved(taken.drop("first", "real"), f"{work}/clashes-{k}")
        if taken.where("clash").isEmpty():
            return taken.select("kind", "entity", "surrogate")
        again = taken.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int"))
        drawn = frames.saved(again.withColumn("surrogate", F.when(F.col("clash"), _draw(secret)).otherwise(F.col("surrogate")))
                             .drop("clash"), f"{work}/draw-{k}")
    raise RuntimeError(f"surrogates still clash after {most_draws} draws")


def _written(unit: Column, surrogate: Column) -> Column:
    """The surrogate in the layout and case of the mention."""
    digits = F.length(F.regexp_replace(unit, r"\D", ""))
    ahead = digits - F.length(surrogate)  # a country code, which stays

    def put(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(unit, F.lit(1), i), r"\D", ""))
        return F.when(c.rlike("[0-9]") & (before >= ahead), F.substr(surrogate, before - ahead + 1, F.lit(1))).otherwise(c)

    return (F.when(F.col("kind").isin(*GROUPED), F.array_join(F.transform(F.split(unit, ""), put), ""))
            .when((F.col("kind") == "secret") & unit.rlike(f"^{HEX}$") & unit.rlike("[A-F]") & (unit == F.upper(unit)), F.upper(surrogate))
            .when(F.col("kind").isin("key", "secret"), surrogate)
            .when(F.col("kind").isin(*KEPT), unit)
            .when((unit == F.upper(unit)) & (F.length(unit) > 1) & unit.rlike(r"\p{L}"), F.upper(surrogate))
            .when(unit.rlike(r"^\p{Lu}"), F.initcap(surrogate)).otherwise(surrogate))


def mentions(docs: DataFrame) -> DataFrame:
    """Every entity as written: the row's address, ``at`` (its number there), ``mention`` and ``kind``."""
    found = frames.located(docs.where(F.col("text").rlike(HINT)), "text", _names(F.col("text")).alias("names"))
    listed = found.select(FILE, ROW, "names", F.posexplode(F.regexp_extract_all("text", _pattern(F.col("names")), F.lit(0)))
                          .alias("at", "mention"))
    alone = F.array_contains("names", F.lower("mention"))
    return listed.withColumn("kind", F.when(alone, "name").otherwise(_kind(F.col("mention")))).drop("names")


def replace(docs: DataFrame, secret: str, work: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; ``replaced`` counts them.

    All other columns and texts without entities stay as they are; null texts
    stay null.  ``docs`` must have row addresses, see ``frames.on_files``.
    """
    units = frames.saved(_units(mentions(docs)), f"{work}/mentions")
    chosen = assign(units, secret, work)
    written = units.join(chosen, ["kind", "entity"]).select(
        FILE, ROW, "at", "part", _written(F.col("unit"), F.col("surrogate")).alias("new"), (F.col("kind") != "number").alias("own"))
    parts = written.groupBy(FILE, ROW, "at").agg(F.sort_array(F.collect_list(F.struct("part", "new"))).alias("p"), F.max("own").alias("own"))
    news = (parts.groupBy(FILE, ROW)
            .agg(F.sort_array(F.collect_list(F.struct("at", F.array_join("p.new", " ").alias("new")))).alias("n"),
                 F.count_if("own").cast("int").alias("replaced_"))
            .select(FILE, ROW, F.col("n.new").alias("news"), "replaced_"))
    has = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "replaced"]).alias("doc_")
    between = F.split("doc_.text", _pattern(_names(F.col("doc_.text"))), -1)
    text = F.array_join(F.flatten(F.zip_with(between, F.concat("news", F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    touched = (frames.located(docs.where(has), whole).join(news, [FILE, ROW])
               .select(F.col("doc_").withField("text", text).alias("doc_"), F.col("replaced_").alias("replaced")))
    return touched.select("doc_.*", "replaced").union(docs.where(~has).select(whole).select("doc_.*", F.lit(0).alias("replaced")))
