"""Made-up texts with odd white space, contractions, scripts and lengths."""

ODD_TEXTS = [
    None, "", " ", "  \n", "a  b", "a \n b\n  c ", "x  y", "x  y", "don't I'll 'tis", " \x1cq",
    "<|endoftext|> <|endoftext|>", "a\n b", "é à 漢字 😀", "word " * 3000, "z" * 4000, "same text", "same text",
]
