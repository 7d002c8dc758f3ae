"""Jobs: session plus table folder in, DataFrame (or a written table) out."""
