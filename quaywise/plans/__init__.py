"""Jobs composed from the operators: music, rental, listening history, traffic, transfer, logs."""
