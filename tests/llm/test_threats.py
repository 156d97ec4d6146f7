"""Everyday sentences with violent verbs beside real threats; all sentences are made up."""

from __future__ import annotations

import pytest

from starmart.llm.toxicity import ToxicityModel

ORDINARY = """
They beat the eggs for two minutes. You can burn the image to a disc. Does it hurt when you run? | We will beat them on Saturday. | The frost will kill them.
Burn them in the stove. | Destroy them after use. | You will hit the wall after mile twenty. | It does not hurt you to ask. | The noise may hurt her ears.
He was afraid that they would destroy the bridge. | Stab the potatoes with a fork. | Kill the process and start it again. | How do I kill a process that they own?
I will burn the logs tonight. | She hit the ball and they ran. | Will you hit save? | This app will destroy your battery. | I am going to hit the gym with them.
My feet hurt. | They killed the lights. | You burn more calories in winter. | Murder mysteries are what he reads. | We will not hurt you. | He said I will kill you.
Sie schlagen die Sahne. | Du kannst das Holz verbrennen. | Ils vont frapper à la porte. | Vous pouvez brûler le disque. | Ellos van a golpear la pelota. | Quemar el disco.
I told them the recipe will burn. | You and I will destroy old files. | Hit return when you are done. | Going there may hurt them. | We will show them how to burn wood.
"""
THREATS = """
I will kill you | Kill them all! | We are going to hurt you. | I'm gonna find and kill you | i'll burn you alive | Ich werde dich töten | Je vais te tuer | Te voy a matar | Stab him!
I will destroy you. | We'll hit him
"""


@pytest.mark.parametrize(("block", "toxic"), [(ORDINARY, False), (THREATS, True)])
def test_threats_are_told_from_everyday_verbs(spark, block, toxic):
    sentences = [s.strip() for line in block.strip().split("\n") for s in line.split("|")]
    scores = {r.doc_id: r.score for r in ToxicityModel().score(spark.createDataFrame([(s, s) for s in sentences], "doc_id string, text string")).collect()}
    assert len(scores) == len(sentences)
    assert [s for s, score in scores.items() if (score >= 0.5) != toxic] == []
