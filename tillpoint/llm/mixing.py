"""Mixing a corpus to target weights by iterative proportional fitting (raking), in SQL expressions only.

Token weights are summed per cell of source, language and topic.  Raking scales the cells until their
totals meet the target share of every source, every language and every topic at once.  Each document is
then drawn with its cell's calibrated weight.

How much is drawn follows from the scarcest cell, which is taken ``most_copies`` times in full.  Where a target asks
for much more of a scarce cell than there is, that would shrink all others with it.  So the mix holds at least ``keep``
of all tokens: scarce cells then stay at ``most_copies``, and the others come as near to their targets as that allows.
``marginals`` tells by how much each target is met.

Targets and caps hold for single values.  Every value with a target of its own, and every one with
``LEAST_SHARE`` of all tokens, is raked alone.  The many small ones that are left are raked together, to the sum
of their targets, so the cell table stays small enough to broadcast whatever the input.
Nulls are a value like any other.  Null and empty texts weigh one token.  Rows equal in id and text are
kept or left together.  Further columns may have any name and type.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.inputs import read_table
from tillpoint.session import cut_lineage

LEAST_SHARE = 0.01
CYCLES = 100
#: The largest share of all tokens that one value may have in the mix.
MOST = {"source": 0.25, "lang": 0.5, "topic": 0.95}


#: The least share of all tokens that the mix holds.
KEEP = 0.9
#: Words that tell a text's topic, in English, German, French and Spanish.
TOPICS = {
    "finance": "bank budget market investor profit revenue aktien gewinn umsatz bénéfice bourse impôts beneficio impuestos mercado",
    "food": "recipe flour butter oven delicious rezept mehl backofen recette farine beurre receta harina mantequilla",
    "health": "patient disease doctor hospital vaccine krankheit arzt krankenhaus maladie médecin hôpital enfermedad médico salud",
    "law": "court license copyright warranty liability gericht gesetz haftung tribunal loi licence ley abogado licencia",
    "politics": "election parliament minister president senate wahl regierung bundestag élection gouvernement ministre elecciones gobierno partido",
    "science": "experiment theory molecule algorithm software theorie forschung algorithmus théorie recherche logiciel teoría investigación algoritmo",
    "sport": "football match goal championship coach fußball mannschaft trainer équipe championnat entraîneur fútbol equipo entrenador",
}
#: A text has a topic from this many of its words on.
LEAST_CUES = 2


def text_topic(text: Column) -> Column:
    """The topic with most of its words in ``text``, the first by name among equals; ``other`` where none has enough."""
    cues = {topic: words.split() for topic, words in TOPICS.items()}
    # grouped by first letter, which may be a capital: most words of a text fail on that letter alone
    by_letter: dict[str, list[str]] = {}
    for w in sorted({w for words in cues.values() for w in words}):
        by_letter.setdefault(w[0], []).append(w[1:])
    every = "|".join(f"[{c}{c.upper()}](?:{'|'.join(rests)})" for c, rests in by_letter.items())
    found = F.transform(F.regexp_extract_all(text, F.lit(rf"(?<!\p{{L}})({every})(?!\p{{L}})"), F.lit(1)), F.lower)
    counts = F.transform(F.array(*(F.struct(F.lit(t).alias("topic"), F.array(*map(F.lit, words)).alias("words")) for t, words in cues.items())),
                         lambda t: F.struct((-F.size(F.filter(found, lambda w: F.array_contains(t["words"], w)))).alias("less"), t["topic"].alias("topic")))
    first = F.array_min(counts)
    return F.when(F.size(found) < LEAST_CUES, "other").when(first["less"] <= -LEAST_CUES, first["topic"]).otherwise("other")


def capped_shares(weights: dict[str, float], most: float, tail: str | None = None) -> dict[str, float]:
    """Shares of ``weights`` with none over ``most``; what is cut goes to the others in proportion.

    With too few values for that cap, all get equal shares.  ``tail`` names an entry that is the sum of many
    values, each smaller than ``1 / most`` others; none of them can reach the cap, so it has none.
    """
    if len(weights) * most <= 1:
        return dict.fromkeys(weights, 1 / len(weights))
    full: set[str] = set()
    while True:
        rest = sum(w for k, w in weights.items() if k not in full)
        scale = (1 - most * len(full)) / rest if rest else 0
        over = {k for k, w in weights.items() if k not in full and k != tail and w * scale > most}
        if not over:
            return {k: most if k in full else w * scale for k, w in weights.items()}
        full |= over


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], cycles: int = CYCLES) -> DataFrame:
    """``cells`` (``targets``' keys and ``weight``) with ``factor``, after which every marginal meets its target.

    All steps run inside one expression over one row: per dimension, the members of each value are an
    array, and a fold multiplies that value's factor by its target over its current total.
    """
    dims = list(targets)
    values = {d: sorted(t) for d, t in targets.items()}
    place = {d: F.array_position(F.array(*map(F.lit, values[d])), F.col(d)).cast("int") for d in dims}
    cell = F.struct(F.col("weight").cast("double").alias("w"), *(place[d].alias(d) for d in dims))
    row = cells.agg(F.collect_list(cell).alias("cells"))
    for d in dims:
        wanted = F.array(*(F.struct(F.lit(targets[d][v]).alias("target"), F.lit(i + 1).alias("place")) for i, v in enumerate(values[d])))
        row = row.withColumn(f"by_{d}", F.transform(wanted, lambda v: F.struct(v["target"], _members(d, v["place"]).alias("cells"))))

    def factors(state: Column, c: Column, dims: list[str]) -> Column:
        out = c["w"]
        for d in dims:
            out = out * F.element_at(state[d], c[d])
        return out

    def fitted(state: Column, d: str) -> Column:
        others = [x for x in dims if x != d]
        # a value whose cells all have a target of zero elsewhere has nothing to scale
        return F.transform(f"by_{d}", lambda m: F.coalesce(F.try_divide(m["target"], F.aggregate(
            m["cells"], F.lit(0.0), lambda total, c: total + factors(state, c, others))), F.lit(0.0)))

    def step(state: Column, i: Column) -> Column:
        out = state
        for k, d in enumerate(dims):
            new = fitted(state, d)
            fields = [(new if x == d else state[x]).alias(x) for x in dims]
            out = F.when(i % len(dims) == k, F.struct(*fields)).otherwise(out)
        return out

    start = F.struct(*(F.array_repeat(F.lit(1.0), len(values[d])).alias(d) for d in dims))
    row = row.select("cells", F.aggregate(F.sequence(F.lit(0), F.lit(cycles * len(dims) - 1)), start, step).alias("state"))
    out = row.select("state", F.explode("cells").alias("c"))
    named = [F.element_at(F.array(*map(F.lit, values[d])), F.col("c")[d]).alias(d) for d in dims]
    return out.select(*named, (factors(F.col("state"), F.col("c"), dims) / F.col("c.w")).alias("factor"))


def _members(dim: str, place: Column) -> Column:
    return F.filter("cells", lambda c: c[dim] == place)


def _own_weights(cells: DataFrame, dim: str, total: float, most: float, targets: dict[str, float] | None) -> tuple[dict[str, float], str]:
    """Weights of the values that are raked alone, and a name for all others together that none of them has."""
    values = cells.groupBy(dim).agg(F.sum("weight").alias("w"))
    if targets is not None:
        own = values.where(F.col(dim).isin(list(targets)))
    else:
        # only the largest values can reach the cap, and at most 1 / most of them
        first = values.orderBy(F.desc("w"), dim).limit(int(1 / most) + 1)
        own = values.where(F.col("w") >= LEAST_SHARE * total).union(first).distinct()
    weights = {r[0]: float(r[1]) for r in own.collect()}
    return weights, max(weights, default="") + "+"


def _drawn(strata: DataFrame, dims: list[str], keep: float, most_copies: int) -> DataFrame:
    """``strata`` (``dims``, ``weight``, ``factor``) with ``probability``, the expected copies of their documents."""
    # The tokens drawn at a scale s are the least, over all k, of: the k scarcest strata in full, the others s times
    # their factor.  Each k thus gives a scale that is needed for ``keep``, and the largest of them is enough.
    first = Window.orderBy(F.desc("factor"), *dims)  # the strata are few, see above
    scaled = F.col("weight") * F.col("factor")
    wanted = strata.where("factor > 0")
    total = wanted.agg(F.sum("weight").alias("w"), F.sum(scaled).alias("wf"), F.max("factor").alias("most")).first()
    if total["most"] is None:
        return strata.select(*dims, F.lit(0.0).alias("probability"))
    full = F.coalesce(F.sum("weight").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(scaled).over(first.rowsBetween(0, Window.unboundedFollowing))
    needed = wanted.select(((keep * total["w"] - most_copies * full) / rest).alias("scale")).agg(F.max("scale")).first()[0]
    scale = max(most_copies / total["most"], needed)
    return strata.select(*dims, F.least(F.lit(float(most_copies)), F.col("factor") * scale).alias("probability"))


def _fitted(docs: DataFrame, dims: dict[str, Column], weight: Column, most: dict[str, float], targets: dict[str, dict[str, float]],
            keep: float, most_copies: int) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """``row``, ``dims``, ``weight``, ``probability`` and the stratum as ``_<dim>``; and the target share of every value."""
    rows = docs.select(F.struct("*").alias("row"), weight.alias("weight"),
                       *(F.coalesce(c.cast("string"), F.lit("(none)")).alias(d) for d, c in dims.items()))
    cells = cut_lineage(rows.groupBy(*dims).agg(F.sum("weight").alias("weight")))
    total = cells.agg(F.sum("weight")).first()[0]
    if total is None:
        return rows.select("*", *(F.col(d).alias(f"_{d}") for d in dims), F.lit(1.0).alias("probability")), {}
    strata, shares = cells, {}
    for d in dims:
        own, tail = _own_weights(cells, d, total, most.get(d, 1.0), targets.get(d))
        fold = F.when(F.col(d).isin(list(own)), F.col(d)).otherwise(tail)
        rows, strata = rows.withColumn(f"_{d}", fold), strata.withColumn(d, fold)
        rest = cells.where(~F.col(d).isin(list(own))).agg(F.sum("weight")).first()[0]
        weights = own if rest is None else own | {tail: float(rest)}
        given = {v: targets[d].get(v, 0.0) for v in weights} if d in targets else capped_shares(weights, most.get(d, 1.0), tail)
        shares[d] = {v: w / sum(given.values()) for v, w in given.items()}
    strata = strata.groupBy(*dims).agg(F.sum("weight").alias("weight"))
    raked = _drawn(cut_lineage(strata.join(F.broadcast(rake(strata, shares)), list(dims))), list(dims), keep, most_copies)
    return rows.join(F.broadcast(raked.select(*(F.col(d).alias(f"_{d}") for d in dims), "probability")), [f"_{d}" for d in dims]), shares


def mix(docs: DataFrame, dims: dict[str, Column], weight: Column, *, most: dict[str, float] | None = None,
        targets: dict[str, dict[str, float]] | None = None, keep: float = 0.0, most_copies: int = 1, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, <dims>, weight, probability, copies)`` per row of ``docs``; ``row`` holds the row itself.

    ``targets`` gives shares per value where they are known; other dimensions take the corpus's own
    shares, with none above ``most``.  ``probability`` is the expected number of ``copies``.
    """
    draw = F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.col(f"row.{text_col}"), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    rows, _ = _fitted(docs, dims, weight, most or {}, targets or {}, keep, most_copies)
    whole = F.floor("probability")
    return rows.select("row", *dims, "weight", "probability", (whole + (draw < F.col("probability") - whole).cast("int")).cast("int").alias("copies"))


def marginals(docs: DataFrame, dims: dict[str, Column], weight: Column, *, most: dict[str, float] | None = None,
              targets: dict[str, dict[str, float]] | None = None, keep: float = 0.0, most_copies: int = 1) -> DataFrame:
    """``(dim, value, share, target, mixed)``: each value's share of the tokens of ``docs``, the one aimed at, and that of the mix."""
    rows, shares = _fitted(docs, dims, weight, most or {}, targets or {}, keep, most_copies)
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dim"), F.col(f"_{d}").alias("value")) for d in dims))).alias("v")
    sums = rows.select("weight", "probability", values).groupBy("v.dim", "v.value").agg(
        F.sum("weight").alias("share"), F.sum(F.col("weight") * F.col("probability")).alias("mixed"))
    aims = docs.sparkSession.createDataFrame([(d, v, s) for d, of in shares.items() for v, s in of.items()], "dim string, value string, target double")
    of_dim = Window.partitionBy("dim")
    return sums.join(aims, ["dim", "value"], "left").select("dim", "value", *(
        F.try_divide(F.col(c), F.sum(c).over(of_dim)).alias(c) if c != "target" else F.col(c) for c in ("share", "target", "mixed")))


def corpus_strata(docs: DataFrame) -> tuple[dict[str, Column], Column]:
    """Source, language and topic of documents, and their weight of about a token per 4 bytes."""
    tokens = (F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / 4) + 1).cast("long")
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": text_topic(F.coalesce("text", F.lit("")))}, tokens


def mixture(spark: SparkSession, sf_dir: str, *, targets: dict[str, dict[str, float]] | None = None, most: dict[str, float] = MOST,
            keep: float = KEEP, most_copies: int = 1) -> DataFrame:
    """Each document's stratum and token weight, the copies to expect of it, and those drawn."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mix(docs, *corpus_strata(docs), targets=targets, most=most, keep=keep, most_copies=most_copies)
    return mixed.select("row.doc_id", "source", "lang", "topic", F.col("weight").alias("n_tokens"), "probability", "copies", (F.col("copies") > 0).alias("sampled"))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str, *, targets: dict[str, dict[str, float]] | None = None,
                   most: dict[str, float] = MOST, keep: float = KEEP, most_copies: int = 1) -> DataFrame:
    """The documents drawn for the mix, with their own columns, each as often as it was drawn."""
    drawn = mix(docs, *corpus_strata(docs), targets=targets, most=most, keep=keep, most_copies=most_copies).where("copies > 0")
    if most_copies > 1:
        drawn = drawn.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return drawn.select("row.*")
