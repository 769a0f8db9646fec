"""Judge URLs by given rules, and by association rules mined from the URLs that those settle."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, ``host/path``) that fits the host or a parent of it, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, folder = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + folder)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Host names, every folder, the file type, every query name and the fragment, one a line."""
    url, host, path = (F.translate(part, "\n", " ") for part in (url, host, path))
    single = {
        "end": F.substring_index(host, ".", -1), "site": F.substring_index(host, ".", -2),
        "name": F.substring_index(host, ".", -3), "first": F.substring_index(host, ".", 1),
        "type": F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1), "fragment": F.regexp_extract(url, "#(.+)", 1),
    }
    several = {
        "folder": F.split(path, "/"),
        "query": F.transform(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"), lambda q: F.substring_index(q, "=", 1)),
    }
    named = [F.array(F.concat(F.lit(f"{kind}="), value)) for kind, value in single.items()]
    named += [F.transform(values, lambda v, kind=kind: F.concat(F.lit(f"{kind}="), v)) for kind, values in several.items()]
    return F.array_join(F.filter(F.array_distinct(F.concat(*named)), lambda t: ~t.endswith("=")), "\n")


class RuleIndex:
    """Association rules by the tokens that they need.

    ``names`` gives the name under which rules know a token; other tokens are in no rule.
    """

    def __init__(self, rules: list[tuple[list[str], str, float, float]], names: dict[str, str]):
        self.names = names
        ranked = sorted(rules, key=lambda r: (-r[2], -r[3], -len(r[0]), r[0], r[1]))
        self.need = [len(tokens) for tokens, *_ in ranked]
        self.verdict = [verdict for _, verdict, *_ in ranked]
        self.by_token = defaultdict(list)
        for number, (tokens, *_) in enumerate(ranked):
            for token in tokens:
                self.by_token[token].append(number)

    def judge(self, tokens: str) -> str | None:
        """The verdict of the surest rule whose tokens are all there."""
        seen: dict[int, int] = defaultdict(int)
        for token in known_tokens(tokens, self.names):
            for rule in self.by_token.get(token, ()):
                seen[rule] += 1
        found = min((rule for rule, n in seen.items() if n == self.need[rule]), default=None)
        return None if found is None else self.verdict[found]


def known_tokens(tokens: str, names: dict[str, str]) -> list[str]:
    return sorted({names[t] for t in tokens.split("\n") if t in names})


def frequent_tokens(labelled: DataFrame, support: float) -> dict[str, str]:
    """The tokens in at least a share ``support`` of the rows; those of just the same rows get one name.

    A long path that many URLs share is thus one token, not one for each
    folder, whose combinations would double with every folder.  At most (tokens
    a URL) / ``support`` tokens are frequent.
    """
    least = support * labelled.count()
    rows = (labelled.select(F.explode(F.split("tokens", "\n")).alias("token"), F.xxhash64("tokens").cast("decimal(20,0)").alias("row"))
            .groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least).collect())
    first: dict[tuple, str] = {}
    return {r.token: first.setdefault((r.n, r.rows), r.token) for r in sorted(rows, key=lambda r: r.token)}


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> RuleIndex:
    """Mine ``tokens`` and ``verdict`` for token combinations that imply a verdict."""
    if labelled.isEmpty():
        return RuleIndex([], {})
    names = frequent_tokens(labelled, support)
    items = map_texts(labelled, "tokens", {"items": "array<string>"},
                      lambda texts: [[known_tokens(t.decode(), names) for t in texts]], keep=["verdict"])
    items = items.select(F.array_append("items", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rows = model.associationRules.where("consequent[0] LIKE 'verdict=%'").collect()
    return RuleIndex([(sorted(r.antecedent), r.consequent[0].removeprefix("verdict="), r.confidence, r.support)
                      for r in rows], names)


def judge_urls(df: DataFrame, rules: list[tuple[str, str]], id: str = "page_id", url: str = "url",
               support: float = 0.005, confidence: float = 0.9, default: str = "allow") -> DataFrame:
    """Allow or block every URL.

    The longest fitting rule of ``rules`` decides.  URLs that none fits are
    judged by token combinations (host names, folders, file type, query names) that
    are frequent among the settled URLs and go with one verdict at
    ``confidence`` or more, the surest first; without one, and for null, the
    verdict is ``default``.  Returns ``id, host, path, rule, verdict``.
    """
    source = df.select(F.col(id).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"))
    host, path = url_parts(F.col("url"))
    parts = source.withColumns({"host": host, "path": path})
    parts = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    parts = stored(parts.select("id", "host", "path", "fit.rule", "fit.verdict",
                                url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")), "urls")
    index = mine_rules(parts.where("verdict IS NOT NULL"), support, confidence)
    found = map_texts(parts, "tokens", {"learned": "string"}, lambda texts: [[index.judge(t.decode()) for t in texts]])
    return found.select(F.col("id").alias(id), "host", "path", "rule",
                        F.coalesce("verdict", "learned", F.lit(default)).alias("verdict"))
