"""Column expressions for cleaning, money, date arithmetic and delimited text. All of them run in the JVM."""
