-- include plans/q08_market_share
