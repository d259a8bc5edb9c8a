"""Account analyses: profiles, recent activity, balance continuity and cash-outs."""
