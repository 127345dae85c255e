"""End-to-end jobs that turn raw input lines into word counts, recommendations and page classifications."""
