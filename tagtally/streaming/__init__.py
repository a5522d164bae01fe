"""Structured Streaming jobs that keep result tables current while landing
files arrive. Progress and operator state live in each query's checkpoint;
each micro-batch appends the absolute rows of the keys it touched, and readers
take the latest row per key, so a restart resumes where the last committed
micro-batch ended and a re-run batch changes nothing."""
