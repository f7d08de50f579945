"""Token, hashtag and word extraction. Each function is a single linear-time regex pass in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters. No-break space and vertical tab are not included.
SEPARATORS = r" \t\n\r\f"
# Characters stripped from the end of a hashtag or word: ASCII punctuation and symbols, and Unicode
# punctuation up to U+FFFF, excluding the underscore.
PUNCTUATION = r"[\p{Punct}\p{IsPunctuation}&&[^_]&&[\x{0}-\x{FFFF}]]"

_TOKEN_CHAR = f"[^{SEPARATORS}]"
# The literal comes first so that the lookbehind is only evaluated at hash signs.
_OPENING_HASH = f"#(?<!{_TOKEN_CHAR}#)"
_UP_TO_TRAILING_PUNCTUATION = f"{_TOKEN_CHAR}+(?<!{PUNCTUATION})"


def _extract_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def tokens(text: Column | str) -> Column:
    """Split text into non-empty tokens, preserving order."""
    return _extract_all(text, f"({_TOKEN_CHAR}+)")


def hashtag_tokens(text: Column | str) -> Column:
    """Extract the tokens that start with ``#``, verbatim."""
    return _extract_all(text, f"({_OPENING_HASH}{_TOKEN_CHAR}*)")


def raw_hashtags(text: Column | str) -> Column:
    """Extract hashtags without the leading ``#``, keeping trailing punctuation."""
    return _extract_all(text, f"{_OPENING_HASH}({_TOKEN_CHAR}+)")


def hashtags(text: Column | str) -> Column:
    """Extract non-empty hashtags without the ``#`` or trailing punctuation, preserving order and duplicates."""
    return _extract_all(text, f"{_OPENING_HASH}({_UP_TO_TRAILING_PUNCTUATION})")


def bare_hashtags(text: Column | str) -> Column:
    """Extract only the hashtags written without trailing punctuation, preserving order and duplicates."""
    return _extract_all(text, f"{_OPENING_HASH}({_TOKEN_CHAR}++)(?<!{PUNCTUATION})")


def distinct_hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags in a text."""
    return F.array_distinct(hashtags(text))


def extract_mentions(text: Column | str) -> Column:
    """Extract mentions without the leading ``@`` or trailing punctuation, preserving order and duplicates."""
    return _extract_all(text, f"@(?<!{_TOKEN_CHAR}@)({_UP_TO_TRAILING_PUNCTUATION})")


def strip_hash_prefix(token: Column | str) -> Column:
    """Remove the first character of a hashtag token, so ``##a`` becomes ``#a``."""
    return F.substr(token, F.lit(2))


def strip_punctuation(token: Column | str) -> Column:
    """Strip trailing punctuation from a token. A punctuation-only token becomes an empty string."""
    return F.regexp_extract(token, f"^{_UP_TO_TRAILING_PUNCTUATION}", 0)


def fold_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. The root collation makes the result independent of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: Column | str, *, inner_hashes: bool = True) -> Column:
    """Extract lowercase tokens without trailing punctuation, excluding hashtags, mentions and URLs.

    If ``inner_hashes`` is false, tokens containing a ``#`` anywhere are also excluded.
    """
    hash_pattern = "#" if inner_hashes else f"[^{SEPARATORS}#]*+#"
    # Prepend a space so the regex does not need a start-of-string check at every character.
    padded = F.concat(F.lit(" "), text)
    matches = _extract_all(
        padded,
        f"[{SEPARATORS}](?!@|https?://|{hash_pattern})({_UP_TO_TRAILING_PUNCTUATION})",
    )
    return F.array_remove(F.split(fold_case(F.array_join(matches, " ")), " "), "")


def join_tags(tags: Column | str) -> Column:
    """Join an array of tags into a space-delimited string. Tags contain no spaces, so ``split_tags`` reverses it."""
    return F.array_join(tags, " ")


def split_tags(joined: Column | str) -> Column:
    """Split a string produced by ``join_tags`` back into an array. Null becomes an empty array."""
    return F.array_remove(F.split(F.coalesce(joined, F.lit("")), " "), "")
