"""Money flows: corridors, payouts, transfer sizes, suspicious transfers and published benchmarks."""
