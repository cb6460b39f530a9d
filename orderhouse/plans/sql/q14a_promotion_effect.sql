-- include plans/q14_promotion_effect
