"""Secret scanning with a random forest to filter out false positives.

A permissive regex extracts candidates: assigned values and long tokens that are not plain words. A
random forest trained on labelled findings scores each one on its length, character class
transitions, dictionary words, path and surrounding words (Saha et al., 2020). The forest is trained
with MLlib and compiled to a single SQL expression, so the scan uses only DataFrame functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from brickwatch.llm import corpus
from brickwatch.operators.relational import with_pushdown_barrier
from brickwatch.runtime import checkpoint, new_scratch_path

CONTEXT_CHARS = 48

_ASSIGNMENT_PATTERN = r"""(?:=|:(?!//))[ \t]{0,4}["']?"""
_VALUE_PATTERN = r"""[^\s"'`,;&=][^\s"'`,;&]{7,}"""
_NOT_PLAIN_WORD_PATTERN = r"(?<![\w+/-])(?![A-Z]?[a-z]++(?![\w+/-]))"
_TOKEN_PATTERN = (
    r"""[\w+/-]{16,}(?:\.[\w-]{16,}){0,2}(?:==?+(?![^\s"',;])(?!["']\w))?"""
)
CANDIDATE_PATTERN = (
    f"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}|{_NOT_PLAIN_WORD_PATTERN}{_TOKEN_PATTERN}"
)

# Regexes for the token prefixes of well-known services.
VENDOR_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gh[opsu]_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xox",
)

# Words that are common in identifiers and placeholders but rare in real credentials.
DICTIONARY = tuple("""
    abstract access account admin application auth base bean buffer build cache change class client
    code config connection content context controller create data default delete demo dummy element
    enter env error event example exception factory false field file format from function get
    handler here host http index info input insert instance item json key list load local login
    manager max message method model module name new none null number object option output page
    param password path placeholder pool private process provider public query read redacted replace
    request resource response result sample secret server service session set settings size source
    state string system test text time todo token true type update url user util value version view
    with write your
    """.split())

# Substrings typically found near credentials and near benign random strings, respectively.
SECRET_KEYWORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passw",
    "pwd",
    "secret",
    "token",
)
BENIGN_KEYWORDS = (
    *(
        "checksum",
        "commit",
        "digest",
        "etag",
        "example",
        "hash",
        "integrity",
        "md5",
        "public",
    ),
    *("revision", "sha1", "sha256", "sha512", "uuid", "version", "_id"),
)

# Path substrings that suggest sample values, generated hashes or real configuration.
PATH_KEYWORDS = {
    "path_is_sample": ("doc", "example", "fixture", "mock", "readme", "sample", "test"),
    "path_is_generated": (".lock", "-lock", ".sum", ".min.", ".svg", "changelog"),
    "path_is_config": (
        ".env",
        ".ini",
        ".properties",
        ".tf",
        ".yaml",
        ".yml",
        "config",
        "settings",
    ),
}


@dataclass(frozen=True)
class SecretForest:
    """A fitted random forest as a SQL expression that maps the feature columns to a probability."""

    expression: str


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return ``(doc_id, path, start, before, candidate, after)`` for each potential credential.

    ``start`` is a zero-based code point offset. The ``before`` and ``after`` context is truncated
    at adjacent candidates. Null or empty texts yield no candidates. Candidates from duplicate rows
    are deduplicated, and null ids are preserved.

    Args:
        path: Name of the source path column. Null or missing paths become empty strings.
    """
    path_col = coalesce(col(path).cast("string"), lit("")) if path else lit("")
    texts = docs.select(corpus.document_key(), path_col, corpus.text_or_empty())
    texts = texts.toDF("doc", "path", "text")

    def add_context(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                index.alias("number"),
                (F.length(gaps[index]) + F.length(match)).alias("advance"),
                F.right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                match.alias("match"),
                F.left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    match_structs = corpus.evaluate_once(
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0),
        lambda matches: when(
            size(matches) > 0,
            corpus.evaluate_once(
                split("text", CANDIDATE_PATTERN),
                lambda gaps: add_context(matches, gaps),
            ),
        ),
    )
    matches = texts.select("doc", "path", inline(match_structs)).distinct()
    end_offset = F.sum("advance").over(
        Window.partitionBy("doc", "path").orderBy("number")
    )
    assignment_prefix = regexp_extract("match", f"^{_ASSIGNMENT_PATTERN}", 0)
    candidate = substr("match", F.length(assignment_prefix) + 1)
    return matches.select(
        "doc.doc_id",
        "path",
        (end_offset - F.length(candidate)).alias("start"),
        concat("before", assignment_prefix).alias("before"),
        candidate.alias("candidate"),
        "after",
    )


def train_secret_forest(
    findings: DataFrame, *, trees: int = 24, depth: int = 8, max_findings: int = 200_000
) -> SecretForest:
    """Train a random forest on labelled ``(path, before, candidate, after, is_secret)`` rows.

    Rows without a label or a candidate are dropped. Other nulls are filled with empty strings.

    Args:
        max_findings: Maximum number of training rows, sampled by row hash.

    Raises:
        ValueError: If the sample does not contain both secrets and false positives.
    """
    spark = findings.sparkSession
    features = _build_feature_columns()
    examples = findings.select("path", "before", "candidate", "after", "is_secret")
    examples = examples.filter(
        col("is_secret").isNotNull() & (F.length("candidate") > 0)
    ).fillna("")
    sample = (
        examples.orderBy(xxhash64(*examples.columns))
        .limit(max_findings)
        .withColumns(features)
    )
    sample = checkpoint(
        sample.select(*features, col("is_secret").cast("int").alias("label"))
    )
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("Training needs both secrets and false positives")

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        sample
    )
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=0,
    ).fit(vectors)
    model_dir = new_scratch_path(spark, "forest")
    forest.save(model_dir)
    nodes_by_tree = [{} for _ in range(trees)]
    for row in spark.read.parquet(f"{model_dir}/data").collect():
        nodes_by_tree[row.treeID][row.nodeData.id] = row.nodeData
    tree_exprs = ", ".join(
        _tree_to_sql(tree, 0, list(features)) for tree in nodes_by_tree
    )
    return SecretForest(
        f"aggregate(array({tree_exprs}), 0D, (a, b) -> a + b) / {trees}"
    )


def score_candidates(candidates: DataFrame, forest: SecretForest) -> DataFrame:
    """Add the ``probability`` that each row from :func:`find_candidates` is a credential."""
    featurized = with_pushdown_barrier(candidates, _build_feature_columns())
    scored = with_pushdown_barrier(featurized, {"probability": expr(forest.expression)})
    return scored.select(*candidates.drop("probability").columns, "probability")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, path, start, length, preview, probability)`` for each likely credential.

    ``start`` and ``length`` give the span to redact. ``preview`` shows only the first three
    characters so that the report does not leak secrets. Nulls, empty texts and duplicate rows are
    handled as in :func:`find_candidates`.
    """
    scored = score_candidates(find_candidates(docs, path), forest)
    return scored.filter(col("probability") >= min_probability).select(
        *("doc_id", "path", "start"),
        F.length("candidate").alias("length"),
        concat(F.left("candidate", lit(3)), lit("...")).alias("preview"),
        "probability",
    )


def _build_feature_columns() -> dict[str, Column]:
    candidate = col("candidate")
    length = F.length("candidate")
    context = concat_ws(" ", "before", "after")
    identifier = regexp_extract("before", r"(\w+)\W*$", 1)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(candidate, pattern, "")) / length

    n_runs = regexp_count(candidate, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    features = {
        "n_chars": length,
        "transitions": (n_runs - 1) / length,
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hex_digits": match_ratio("[0-9a-f]"),
        "symbols": match_ratio("[^a-zA-Z0-9]"),
        "code_marks": match_ratio(r"[.(){}<>\[\]]"),
        "rare_letters": match_ratio("(?i)[bfgjkmpqvwxyz]"),
        "dictionary_coverage": match_ratio(_build_keyword_pattern(DICTIONARY)),
        "has_vendor_prefix": candidate.rlike(f"^(?:{'|'.join(VENDOR_PREFIXES)})"),
        "is_assigned": col("before").rlike(f"{_ASSIGNMENT_PATTERN}$"),
        "name_is_secret": identifier.rlike(_build_keyword_pattern(SECRET_KEYWORDS)),
        "name_is_harmless": identifier.rlike(_build_keyword_pattern(BENIGN_KEYWORDS)),
        "secret_words_near": regexp_count(
            context, lit(_build_keyword_pattern(SECRET_KEYWORDS))
        ),
        "harmless_words_near": regexp_count(
            context, lit(_build_keyword_pattern(BENIGN_KEYWORDS))
        ),
        **{
            name: col("path").rlike(_build_keyword_pattern(keywords))
            for name, keywords in PATH_KEYWORDS.items()
        },
    }
    return {name: column.cast("double") for name, column in features.items()}


def _build_keyword_pattern(keywords: tuple[str, ...]) -> str:
    """Build a case-insensitive regex that matches any of ``keywords``, trying the longest first."""
    return "(?i)" + "|".join(
        rf"\Q{keyword}\E" for keyword in sorted(keywords, key=len, reverse=True)
    )


def _tree_to_sql(
    nodes: Mapping[int, Row], node_id: int, feature_names: list[str]
) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats):.4f}D"
    condition = f"{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    left, right = (
        _tree_to_sql(nodes, child, feature_names)
        for child in (node.leftChild, node.rightChild)
    )
    return f"if({condition}, {left}, {right})"
