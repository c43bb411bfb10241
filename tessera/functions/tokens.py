"""Post tokenizer: one ordered regex alternation, evaluated by ``regexp_extract_all``.

Java's alternation is ordered, so at each position the first class that matches
wins, not the longest.  Letters are spelled in both cases instead of using a
case-insensitive flag, and word, digit and space classes are spelled with Unicode
properties, so the pattern means the same in Java and in RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

W = r"[\p{L}\p{N}_]"  # a word character
D = r"\p{Nd}"  # a decimal digit
S = r"[\t\n\x0B\f\r \x{85}\p{Z}]"  # a white-space character
NOT_S = r"[^\t\n\x0B\f\r \x{85}\p{Z}]"
MOUTH = r"[)\](}\[{dDpP/\\:@|]"
EYES = r"[:;=8]"
NOSE = r"[-oO*']"

# Token classes in priority order.
TOKEN_CLASSES = (
    ("phone", rf"(?:[+]?[01][-.{S[1:-1]}]*)?(?:[(]?{D}{{3}}[-.{S[1:-1]})]*)?{D}{{3}}[-.{S[1:-1]}]*{D}{{4}}"),
    ("url", r"[hH][tT][tT][pP][sS]?://[A-Za-z!$-_]+"),
    ("emoticon", rf"[<>]?{EYES}{NOSE}?{MOUTH}|{MOUTH}{NOSE}?{EYES}[<>]?"),
    ("tag", r"<[^>]+>"),
    ("handle", rf"@{W}+"),
    ("hashtag", rf"#+{W}[\p{{L}}\p{{N}}_'-]*{W}"),
    ("compound", r"[A-Za-z][A-Za-z'_-]+[A-Za-z]"),
    ("number", rf"[+-]?{D}+[,/.:-]{D}+[+-]?"),
    ("word", rf"{W}+"),
    ("ellipsis", rf"\.[.{S[1:-1]}]*\."),
    ("other", NOT_S),
)

TOKEN_PATTERN = "|".join(f"(?:{p})" for _, p in TOKEN_CLASSES)
# Tokens containing a URL keep their case.
URL_PATTERN = dict(TOKEN_CLASSES)["url"]


# Stands for a '<' that no '>' follows: as no tag can begin there, the text behind it needn't be searched for an end.
OPEN = "\ue000"
_OPEN_PATTERN = TOKEN_PATTERN.replace("[<>]?", f"[<>{OPEN}]?").replace("[A-Za-z!$-_]+", f"[A-Za-z!$-_{OPEN}]+")


def tokenize(text: Column) -> Column:
    """Tokens of ``text`` in order, repeats kept, original case."""
    tail = F.substring_index(text, ">", -1)
    marked = tail.contains("<") & ~text.contains(OPEN)
    head = F.left(text, F.char_length(text) - F.char_length(tail))
    tokens = F.regexp_extract_all(F.concat(head, F.replace(tail, F.lit("<"), F.lit(OPEN))), F.lit(_OPEN_PATTERN), 0)
    restored = F.transform(tokens, lambda t: F.replace(t, F.lit(OPEN), F.lit("<")))
    return F.when(marked, restored).otherwise(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0))


def fold_case(tokens: Column, keep_pattern: str = URL_PATTERN, marker: str = "://") -> Column:
    """Lower-case every token except those matching ``keep_pattern`` somewhere.

    ``marker`` is a substring every match contains; testing it first spares the
    regex for the tokens that cannot match.
    """
    return F.transform(tokens, lambda t: F.when(t.contains(marker) & t.rlike(keep_pattern), t).otherwise(F.lower(t)))


def post_tokens(text: Column) -> Column:
    """Case-folded tokens of already decoded post text."""
    return fold_case(tokenize(text))
