"""Model count tables as tab-separated text lines.

Layouts (one record per line, numbers in plain decimal):

    doc_counts    label TAB n_docs
    term_counts   label TAB term TAB n
    vocabulary    term TAB 1
    token_totals  label TAB n_tokens

Lines are written in byte order of their fields. A value containing a TAB, CR or LF
cannot be written in this layout and makes the export fail. Reading validates every line:
malformed lines are either returned in a quarantine table or, in strict mode, fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.operators.ordering import with_global_position

TEXT_OUTPUTS = ("doc_counts", "term_counts", "vocabulary", "token_totals")
FIELDS = {
    "doc_counts": ["label", "n_docs"],
    "term_counts": ["label", "term", "n"],
    "vocabulary": ["term", "one"],
    "token_totals": ["label", "n_tokens"],
}
ORDER = {
    "doc_counts": ["label"],
    "term_counts": ["label", "term"],
    "vocabulary": ["term"],
    "token_totals": ["label"],
}
N_FIELDS = {"doc_counts": 2, "term_counts": 3, "vocabulary": 2, "token_totals": 2}

_BAD_CHARS = r"[\t\r\n]"


def _line(df: DataFrame, fields: list[str]):
    parts = [F.col(f).cast("string") for f in fields]
    bad = F.lit(False)
    for p in parts:
        bad = bad | F.coalesce(p.rlike(_BAD_CHARS), F.lit(False))
    line = F.concat_ws("\t", *parts)
    return F.when(bad, F.raise_error(F.lit("a value contains a TAB, CR or LF and cannot be exported as text"))).otherwise(line)


def model_text_tables(model) -> dict[str, DataFrame]:
    """The four count tables of a model in their text layouts' columns."""
    return {
        "doc_counts": model.doc_counts.select("label", "n_docs"),
        "term_counts": model.term_counts.select("label", "term", "n"),
        "vocabulary": model.vocabulary().select("term", F.lit(1).alias("one")),
        "token_totals": model.token_totals().select("label", "n_tokens"),
    }


def write_model_text(model, target: str, overwrite: bool = False) -> None:
    """Write the four count tables as sorted text lines under ``target/<output>``."""
    mode = "overwrite" if overwrite else "errorifexists"
    for name, df in model_text_tables(model).items():
        df.orderBy(*ORDER[name]).select(_line(df, FIELDS[name]).alias("value")).write.mode(mode).text(f"{target}/{name}")


def read_model_text_lines(spark, target: str) -> DataFrame:
    """The exported lines read back: output, position (1-based, in export order), line."""
    parts = []
    for name in TEXT_OUTPUTS:
        lines = spark.read.text(f"{target}/{name}").select(F.col("value").alias("line"))
        fields = F.split(F.col("line"), "\t", -1)
        keyed = lines.select("line", *[F.get(fields, i).alias(f"_k{i}") for i in range(len(ORDER[name]))])
        ranked = with_global_position(keyed, [f"_k{i}" for i in range(len(ORDER[name]))])
        parts.append(ranked.select(F.lit(name).alias("output"), "position", "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_count_lines(lines: DataFrame, output: str = "term_counts") -> DataFrame:
    """Validate and parse saved count lines.

    Input columns: model, file, line_no, line (one row per text line). One trailing CR is
    removed; blank lines (empty or only spaces and tabs) are skipped. A term_counts line
    must have exactly three TAB-separated fields, a non-empty first field and a count of
    decimal digits that fits in 64 bits; a doc_counts line likewise with two fields.
    Returns every non-blank line with ``valid``, label, term (null for doc_counts) and n.
    """
    n_fields = N_FIELDS[output]
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, "\t", -1)
    count_field = F.get(fields, n_fields - 1)
    n = F.when(count_field.rlike(r"^[0-9]+\z"), count_field.try_cast("bigint"))
    valid = (F.size(fields) == n_fields) & (F.get(fields, 0) != "") & n.isNotNull()
    rows = lines.withColumn("_text", text).filter(~F.col("_text").rlike(r"^[ \t]*\z"))
    return rows.select(
        *[c for c in lines.columns],
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.get(fields, 0).alias("label"),
        (F.get(fields, 1) if n_fields == 3 else F.lit(None).cast("string")).alias("term"),
        n.alias("n"),
    )


def scan_count_lines(lines: DataFrame, output: str = "term_counts", strict: bool = False, quarantine: str | None = None) -> DataFrame:
    """Valid parsed lines of one output kind.

    Malformed lines are written to ``quarantine`` (model, file, line_no, line) when a
    path is given. With ``strict`` the job fails on the first malformed line instead.
    """
    parsed = parse_count_lines(lines.filter(F.col("output") == output), output)
    if strict:
        parsed = parsed.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed count line: "), F.col("file"), F.lit(":"), F.col("line_no").cast("string")))
            ),
        )
    elif quarantine:
        parsed.filter(~F.col("valid")).select("model", "file", "line_no", "line").write.mode("errorifexists").parquet(quarantine)
    cols = ["model", "file", "line_no", "label"] + (["term"] if output == "term_counts" else []) + ["n"]
    return parsed.filter("valid").select(*cols)
