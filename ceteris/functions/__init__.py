"""Column functions built from native Spark expressions, which run entirely in the JVM."""
