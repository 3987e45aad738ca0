"""End-to-end jobs. Each takes a session and the folder holding the input tables,
runs one job and returns its result as a DataFrame. Jobs that write output place
it in a fresh folder of their own under the session's checkpoint root."""
