"""Column expressions for node ids, cycles, log lines, hashes and timezone-naive timestamps."""
