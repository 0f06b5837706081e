"""End-to-end pipelines that chain jobs from source to sink. Each scheduler task calls one pipeline."""
