"""DataFrame -> DataFrame transforms; each works on batch and streaming input alike unless noted."""
