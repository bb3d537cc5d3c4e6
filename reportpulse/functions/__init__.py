"""Column expressions: text cleaning, sentence marking, tokens, dates, folding and stems."""
