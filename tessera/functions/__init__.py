"""Column expressions built from Spark built-in functions: text, entities, tokens, hash uniforms."""
