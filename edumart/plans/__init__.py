"""The model's layers (staging, overlay, marts) and the analyses built on them."""
