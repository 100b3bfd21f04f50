"""DataFrame transforms over trades, frames and topic records."""
