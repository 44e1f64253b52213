"""End-to-end jobs: social posts, newsletter digests and blogs."""
